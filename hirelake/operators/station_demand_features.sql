WITH starts AS (
  SELECT trim(regexp_replace(replace(lower(nfc_normalize(startstation_name)), ',', ''), '\s+', ' ', 'g')) AS station, start_date::DATE AS day, rental_id
  FROM staged_trips
), daily AS (
  SELECT station, day, count(DISTINCT rental_id) AS n FROM starts WHERE station NOT IN ('', 'nan', 'none') GROUP BY station, day
), calendar AS (
  SELECT station, unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY station
), filled AS (
  SELECT station, day, coalesce(n, 0) AS starts FROM calendar LEFT JOIN daily USING (station, day)
)
SELECT station, day, CAST(isodow(day) AS INTEGER) AS weekday, CAST(starts AS BIGINT) AS starts,
       lag(starts) OVER days AS starts_day_before, lag(starts, 7) OVER days AS starts_week_before,
       CASE WHEN row_number() OVER days > 28 THEN
         avg(starts) OVER (PARTITION BY station ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS mean_4_weeks
FROM filled WINDOW days AS (PARTITION BY station ORDER BY day)
