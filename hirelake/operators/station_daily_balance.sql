WITH d AS (
  SELECT startstation_name AS station_name, CAST(start_date AS DATE) AS day,
         CAST(count(DISTINCT rental_id) AS BIGINT) AS departures
  FROM staged_trips GROUP BY 1, 2
), a AS (
  SELECT endstation_name AS station_name, CAST(end_date AS DATE) AS day,
         CAST(count(DISTINCT rental_id) AS BIGINT) AS arrivals
  FROM staged_trips GROUP BY 1, 2
)
SELECT coalesce(d.station_name, a.station_name) AS station_name, coalesce(d.day, a.day) AS day,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net
FROM d FULL JOIN a ON d.station_name = a.station_name AND d.day = a.day
