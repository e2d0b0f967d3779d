WITH fact AS (
  SELECT t.rental_id, t.start_date, date_diff('minute', t.start_date, t.end_date) AS duration,
         s.borough AS startstation_borough
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
)
SELECT CAST(start_date AS DATE) AS day, startstation_borough AS borough,
       CAST(count(DISTINCT rental_id) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(avg(duration) AS DOUBLE) AS avg_duration
FROM fact GROUP BY 1, 2
