WITH g AS (
  SELECT CAST(year(t.start_date) AS BIGINT) AS year, s.borough, CAST(count(DISTINCT t.rental_id) AS BIGINT) AS hires
  FROM staged_trips t LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
)
SELECT year, borough, hires, CAST(hires AS DOUBLE) / sum(hires) OVER (PARTITION BY year) AS share FROM g
