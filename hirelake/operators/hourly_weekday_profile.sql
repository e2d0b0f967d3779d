WITH h AS (SELECT DISTINCT rental_id, start_date, end_date FROM staged_trips),
g AS (
  SELECT CAST(isodow(start_date) AS INTEGER) AS weekday, CAST(hour(start_date) AS INTEGER) AS hour,
         CAST(count(*) AS BIGINT) AS hires,
         CAST(avg(date_diff('minute', start_date, end_date)) AS DOUBLE) AS avg_duration
  FROM h GROUP BY 1, 2
)
SELECT weekday, hour, hires, avg_duration, CAST(hires AS DOUBLE) / sum(hires) OVER () AS share FROM g
