WITH g AS (
  SELECT CAST(year(t.start_date) AS BIGINT) AS year, s.borough, CAST(count(DISTINCT t.rental_id) AS BIGINT) AS hires
  FROM staged_trips t JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
)
SELECT a.year, a.borough, a.hires, b.hires AS prev_hires,
       CAST(a.hires - b.hires AS DOUBLE) / b.hires AS growth
FROM g a LEFT JOIN g b ON a.borough = b.borough AND b.year = a.year - 1
