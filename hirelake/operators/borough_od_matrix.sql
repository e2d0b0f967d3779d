SELECT s.borough AS start_borough, e.borough AS end_borough,
       CAST(count(DISTINCT t.rental_id) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(avg(date_diff('minute', t.start_date, t.end_date)) AS DOUBLE) AS avg_duration
FROM staged_trips t
LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
GROUP BY 1, 2
