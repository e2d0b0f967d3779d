WITH d AS (
  SELECT rental_id, export_id, start_date, end_date,
         CAST(date_diff('minute', start_date, end_date) AS BIGINT) AS duration
  FROM staged_trips
)
SELECT *, CASE WHEN duration < 0 THEN 'negative' WHEN duration = 0 THEN 'zero' ELSE 'over_day' END AS kind
FROM d WHERE duration <= 0 OR duration > 1440
