WITH hires AS (
  SELECT DISTINCT rental_id, start_date, end_date, trim(regexp_replace(replace(lower(nfc_normalize(startstation_name)), ',', ''), '\s+', ' ', 'g')) AS f, trim(regexp_replace(replace(lower(nfc_normalize(endstation_name)), ',', ''), '\s+', ' ', 'g')) AS t
  FROM staged_trips WHERE end_date >= start_date
), changes AS (
  SELECT station, moment, sum(c) AS c FROM (
    SELECT f AS station, start_date AS moment, 1 AS c FROM hires UNION ALL SELECT t, end_date, -1 FROM hires)
  WHERE station NOT IN ('', 'nan', 'none') GROUP BY ALL
), running AS (
  SELECT station, moment::DATE AS day, sum(c) OVER (PARTITION BY station, moment::DATE ORDER BY moment) AS n FROM changes
)
SELECT station, day, CAST(greatest(max(n), 0) AS BIGINT) AS bikes_needed, CAST(greatest(-min(n), 0) AS BIGINT) AS docks_needed
FROM running GROUP BY ALL
