WITH hires AS (
  SELECT DISTINCT rental_id, start_date, end_date FROM staged_trips WHERE end_date > start_date
), changes AS (
  SELECT moment, sum(c) AS c FROM (
    SELECT start_date AS moment, 1 AS c FROM hires UNION ALL SELECT end_date, -1 FROM hires
    UNION ALL SELECT unnest(generate_series(min(start_date)::DATE::TIMESTAMP, max(end_date), INTERVAL 1 DAY)), 0 FROM hires)
  GROUP BY moment
), running AS (
  SELECT moment, sum(c) OVER (ORDER BY moment) AS n FROM changes
)
SELECT moment::DATE AS day, CAST(max(n) AS BIGINT) AS peak_hires, arg_min(moment, (-n, moment)) AS peak_at
FROM running GROUP BY 1 HAVING max(n) > 0
