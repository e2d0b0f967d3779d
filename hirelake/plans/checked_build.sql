WITH fact AS (
  SELECT t.rental_id, t.start_date, t.end_date,
         date_diff('minute', t.start_date, t.end_date) AS duration,
         t.startstation_name, t.endstation_name,
         s.borough AS startstation_borough, e.borough AS endstation_borough
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
), fact_checks AS (
  SELECT 'bh_fact' AS table_name, 'rental_id' AS column_name, 'unique' AS check_name,
         CAST((SELECT count(*) FROM (SELECT rental_id FROM fact WHERE rental_id IS NOT NULL
                GROUP BY rental_id HAVING count(*) > 1)) AS BIGINT) AS failures
  UNION ALL
  SELECT 'bh_fact', c, 'not_null', CAST(n AS BIGINT) FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE rental_id IS NULL) AS rental_id,
                    count(*) FILTER (WHERE start_date IS NULL) AS start_date,
                    count(*) FILTER (WHERE end_date IS NULL) AS end_date,
                    count(*) FILTER (WHERE duration IS NULL) AS duration,
                    count(*) FILTER (WHERE startstation_name IS NULL) AS startstation_name,
                    count(*) FILTER (WHERE endstation_name IS NULL) AS endstation_name,
                    count(*) FILTER (WHERE startstation_borough IS NULL) AS startstation_borough,
                    count(*) FILTER (WHERE endstation_borough IS NULL) AS endstation_borough
             FROM fact) ON COLUMNS(*) INTO NAME c VALUE n)
), mart AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, startstation_borough AS borough,
         avg(duration) AS avg_duration, count(DISTINCT rental_id) AS hires
  FROM fact GROUP BY 1, 2
), failed AS (
  SELECT coalesce(max(failures), 0) > 0 AS f FROM fact_checks
), mart_checks AS (
  SELECT 'bh_core_agg' AS table_name, c AS column_name, 'not_null' AS check_name,
         CASE WHEN (SELECT f FROM failed) THEN NULL ELSE CAST(n AS BIGINT) END AS failures
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE year IS NULL) AS year,
                        count(*) FILTER (WHERE borough IS NULL) AS borough,
                        count(*) FILTER (WHERE avg_duration IS NULL) AS avg_duration,
                        count(*) FILTER (WHERE hires IS NULL) AS hires
                 FROM mart) ON COLUMNS(*) INTO NAME c VALUE n)
)
SELECT * FROM fact_checks UNION ALL SELECT * FROM mart_checks
