WITH fact AS (
  SELECT t.export_id, t.rental_id, s.borough AS sb, e.borough AS eb
  FROM staged_trips t
  LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
), f AS (
  SELECT export_id, CAST(count(*) AS BIGINT) AS fact_rows,
         CAST(count(*) FILTER (WHERE sb IS NULL) AS BIGINT) AS null_start_borough,
         CAST(count(*) FILTER (WHERE eb IS NULL) AS BIGINT) AS null_end_borough,
         CAST(count(DISTINCT rental_id) AS BIGINT) AS distinct_hires
  FROM fact GROUP BY 1
), s AS (SELECT export_id, CAST(count(*) AS BIGINT) AS staged_rows FROM staged_trips GROUP BY 1)
SELECT s.export_id, s.staged_rows, f.fact_rows, f.fact_rows - s.staged_rows AS extra_rows,
       f.null_start_borough, f.null_end_borough, f.distinct_hires
FROM s JOIN f ON s.export_id = f.export_id
