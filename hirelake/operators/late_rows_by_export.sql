WITH t AS (
  SELECT export_id, start_date,
         CAST(regexp_extract(export_id, '^[0-9]+') AS DECIMAL(38, 0)) AS ord
  FROM staged_trips WHERE regexp_matches(export_id, '^[0-9]')
), o AS (SELECT ord, max(start_date) AS m FROM t GROUP BY 1),
h AS (SELECT a.ord, (SELECT max(b.m) FROM o b WHERE b.ord < a.ord) AS horizon FROM o a)
SELECT t.export_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.start_date < h.horizon) AS BIGINT) AS late_rows,
       CAST(max(floor(epoch(h.horizon - t.start_date) / 86400)) FILTER (WHERE t.start_date < h.horizon) AS BIGINT) AS max_late_days
FROM t JOIN h ON t.ord = h.ord GROUP BY 1
