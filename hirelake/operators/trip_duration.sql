SELECT rental_id, start_date, end_date, export_id,
       CAST(date_diff('minute', start_date, end_date) AS BIGINT) AS duration
FROM staged_trips
