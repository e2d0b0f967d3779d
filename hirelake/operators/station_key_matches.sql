WITH u AS (
  SELECT n AS station_name, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends FROM (
    SELECT startstation_name AS n, 1 AS s, 0 AS e FROM staged_trips
    UNION ALL SELECT endstation_name, 0, 1 FROM staged_trips) GROUP BY 1
), seed AS (
  SELECT station_name AS k, CAST(count(*) AS BIGINT) AS matches, list_sort(list_distinct(list(borough))) AS boroughs
  FROM station_boroughs GROUP BY 1
)
SELECT u.station_name, replace(u.station_name, ',', '') AS station_key,
       coalesce(seed.matches, 0) AS matches, coalesce(seed.boroughs, CAST([] AS VARCHAR[])) AS boroughs,
       u.starts, u.ends
FROM u LEFT JOIN seed ON replace(u.station_name, ',', '') = seed.k
