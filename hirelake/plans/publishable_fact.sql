WITH fact AS (
  SELECT DISTINCT t.rental_id, t.start_date, t.end_date, date_diff('minute', t.start_date, t.end_date) AS duration,
         t.startstation_name, t.endstation_name, s.borough AS startstation_borough, e.borough AS endstation_borough
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
), single AS (
  SELECT rental_id FROM fact GROUP BY 1 HAVING count(*) = 1
)
SELECT * FROM fact WHERE rental_id IN (SELECT rental_id FROM single) AND rental_id IS NOT NULL AND start_date IS NOT NULL
  AND end_date IS NOT NULL AND startstation_name IS NOT NULL AND endstation_name IS NOT NULL
  AND startstation_borough IS NOT NULL AND endstation_borough IS NOT NULL
