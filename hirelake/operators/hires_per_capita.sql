WITH g AS (
  SELECT CAST(year(t.start_date) AS BIGINT) AS year, s.borough, CAST(count(DISTINCT t.rental_id) AS BIGINT) AS hires
  FROM staged_trips t JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
)
SELECT g.year, g.borough, g.hires, CAST(p.population AS BIGINT) AS population,
       CAST(g.hires * 1000 AS DOUBLE) / p.population AS hires_per_1000
FROM g JOIN borough_population p ON g.borough = p.borough WHERE p.population > 0
