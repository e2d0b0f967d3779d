WITH u AS (
  SELECT n AS station_name, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends FROM (
    SELECT startstation_name AS n, 1 AS s, 0 AS e FROM staged_trips
    UNION ALL SELECT endstation_name, 0, 1 FROM staged_trips) GROUP BY 1
)
SELECT * FROM u WHERE replace(station_name, ',', '') NOT IN (SELECT station_name FROM station_boroughs)
