WITH g AS (
  SELECT year(t.start_date) AS year, s.borough, count(DISTINCT t.rental_id) AS hires
  FROM staged_trips t LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
), y AS (SELECT CAST(year AS BIGINT) AS year, CAST(sum(hires) AS BIGINT) AS hires FROM g GROUP BY 1)
SELECT year, hires, hires - lag(hires) OVER (ORDER BY year) AS change,
       CAST((hires - lag(hires) OVER (ORDER BY year)) AS DOUBLE) / lag(hires) OVER (ORDER BY year) AS pct_change
FROM y
