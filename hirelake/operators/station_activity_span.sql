SELECT startstation_name, min(start_date) AS first_start, max(start_date) AS last_start,
       CAST(count(DISTINCT CAST(start_date AS DATE)) AS BIGINT) AS active_days,
       CAST(count(DISTINCT rental_id) AS BIGINT) AS hires
FROM staged_trips GROUP BY 1
