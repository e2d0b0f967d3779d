WITH fact AS (
  SELECT t.rental_id, t.start_date,
         date_diff('minute', t.start_date, t.end_date) AS duration,
         s.borough AS startstation_borough
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
), agg AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, startstation_borough AS borough,
         CAST(avg(duration) AS DOUBLE) AS avg_duration,
         CAST(count(DISTINCT rental_id) AS BIGINT) AS hires
  FROM fact GROUP BY 1, 2
), geo AS (
  SELECT o.District AS borough, o.Geometry AS geometry, CAST(p.population AS BIGINT) AS population
  FROM borough_outlines o LEFT JOIN borough_population p ON o.District = p.borough
)
SELECT agg.year, agg.borough, agg.avg_duration, agg.hires, geo.geometry, geo.population
FROM agg LEFT JOIN geo ON agg.borough = geo.borough
