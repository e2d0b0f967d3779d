SELECT t.rental_id, t.start_date, t.end_date,
       CAST(date_diff('minute', t.start_date, t.end_date) AS BIGINT) AS duration,
       t.startstation_name, t.endstation_name,
       s.borough AS startstation_borough, e.borough AS endstation_borough
FROM staged_trips t
LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
