WITH ids AS (
  SELECT extract_id, trim(fields[list_position(list_transform(names, lambda n: lower(n) IN ('rental id', 'number')), true)]) AS t FROM lake_rows
), lake AS (
  SELECT extract_id, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(t, '.', 1) AS BIGINT) END AS rental_id FROM ids
), staged AS (
  SELECT regexp_replace(export_id, '\.parquet$', '') AS extract_id, rental_id FROM staged_trips
), missing AS (
  SELECT extract_id, count(*) AS n FROM (SELECT extract_id, rental_id FROM lake WHERE rental_id IS NOT NULL EXCEPT SELECT * FROM staged) GROUP BY 1
), extra AS (
  SELECT extract_id, count(*) AS n FROM (SELECT extract_id, rental_id FROM staged EXCEPT SELECT * FROM lake) GROUP BY 1
), exports AS (
  SELECT extract_id FROM lake UNION SELECT extract_id FROM staged UNION SELECT extract_id FROM lake_manifest
), counts AS (
  SELECT extract_id, coalesce(l.n, 0) AS lake_rows, coalesce(s.n, 0) AS staged_rows, row_count AS manifest_rows,
         coalesce(missing.n, 0) AS missing_hires, coalesce(extra.n, 0) AS extra_hires
  FROM exports
  LEFT JOIN (SELECT extract_id, count(*) AS n FROM lake GROUP BY 1) l USING (extract_id)
  LEFT JOIN (SELECT extract_id, count(*) AS n FROM staged GROUP BY 1) s USING (extract_id)
  LEFT JOIN lake_manifest USING (extract_id) LEFT JOIN missing USING (extract_id) LEFT JOIN extra USING (extract_id)
)
SELECT *, coalesce(lake_rows = staged_rows AND lake_rows = manifest_rows AND missing_hires = 0 AND extra_hires = 0, false) AS agrees FROM counts
