WITH uses AS (
  SELECT rental_id, replace(startstation_name, ',', '') AS k, hour(start_date) AS hour, TRUE AS s FROM staged_trips
  UNION ALL SELECT rental_id, replace(endstation_name, ',', ''), hour(end_date), FALSE FROM staged_trips
), counts AS (
  SELECT b.borough, CAST(hour AS INTEGER) AS hour, count(DISTINCT rental_id) FILTER (s) AS starts, count(DISTINCT rental_id) FILTER (NOT s) AS ends
  FROM uses LEFT JOIN station_boroughs b ON k = b.station_name GROUP BY ALL
)
SELECT borough, hour, starts, ends, ends - starts AS net FROM counts
