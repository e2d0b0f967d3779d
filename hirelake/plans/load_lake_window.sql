WITH records AS (
  SELECT r.extract_id, r.fields, list_transform(r.names, lambda n: CASE
      WHEN lower(n) IN ('rental id', 'number') THEN 'id'
      WHEN lower(n) = 'start date' THEN 'start' WHEN lower(n) = 'end date' THEN 'end'
      WHEN lower(n) IN ('startstation name', 'start station', 'start station name') THEN 'from'
      WHEN lower(n) IN ('endstation name', 'end station', 'end station name') THEN 'to' END) AS c
  FROM lake_rows r WHERE r.extract_id IN (SELECT extract_id FROM lake_manifest)
), texts AS (
  SELECT extract_id,
         CASE WHEN list_contains(c, 'id') THEN coalesce(trim(fields[list_position(c, 'id')]), '') END AS id,
         CASE WHEN list_contains(c, 'start') THEN coalesce(trim(fields[list_position(c, 'start')]), '') END AS s,
         CASE WHEN list_contains(c, 'end') THEN coalesce(trim(fields[list_position(c, 'end')]), '') END AS e,
         CASE WHEN list_contains(c, 'from') THEN coalesce(fields[list_position(c, 'from')], '') END AS f,
         CASE WHEN list_contains(c, 'to') THEN coalesce(fields[list_position(c, 'to')], '') END AS t
  FROM records
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(id, '.', 1) AS BIGINT) END AS rental_id,
         try_strptime(s, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS start_date,
         try_strptime(e, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS end_date
  FROM texts
), bad AS (
  SELECT DISTINCT extract_id FROM typed
  WHERE s IS NULL OR e IS NULL OR f IS NULL OR t IS NULL OR rental_id IS NULL
     OR (s <> '' AND start_date IS NULL) OR (e <> '' AND end_date IS NULL)
)
SELECT rental_id, start_date, end_date, nullif(f, '') AS startstation_name, nullif(t, '') AS endstation_name,
       extract_id || '.parquet' AS export_id
FROM typed
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND extract_id NOT IN (SELECT extract_id FROM bad)
