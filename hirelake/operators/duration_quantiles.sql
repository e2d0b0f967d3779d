WITH fact AS (
  SELECT CAST(year(t.start_date) AS BIGINT) AS year, s.borough,
         CAST(date_diff('minute', t.start_date, t.end_date) AS BIGINT) AS d
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
), r AS (
  SELECT year, borough, d, row_number() OVER (PARTITION BY year, borough ORDER BY d) AS pos,
         count(*) OVER (PARTITION BY year, borough) AS n
  FROM fact
)
SELECT year, borough, CAST(max(n) AS BIGINT) AS n, min(d) AS min_duration,
       min(d) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50,
       min(d) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90,
       max(d) AS max_duration
FROM r GROUP BY 1, 2
