WITH keys AS (
  SELECT DISTINCT replace(unnest([startstation_name, endstation_name]), ',', '') AS station_name FROM staged_trips
), seed AS (
  SELECT trim(regexp_replace(replace(lower(nfc_normalize(station_name)), ',', ''), '\s+', ' ', 'g')) AS k, min(borough) AS b,
         min(trim(regexp_replace(replace(lower(nfc_normalize(replace(borough, '&', 'and'))), ',', ''), '\s+', ' ', 'g'))) AS area, max(trim(regexp_replace(replace(lower(nfc_normalize(replace(borough, '&', 'and'))), ',', ''), '\s+', ' ', 'g'))) AS other
  FROM station_boroughs GROUP BY 1
), written AS (
  SELECT trim(regexp_replace(replace(lower(nfc_normalize(replace(District, '&', 'and'))), ',', ''), '\s+', ' ', 'g')) AS area, min(District) AS d FROM borough_outlines GROUP BY 1
), repaired AS (
  SELECT station_name, coalesce(d, b) AS borough
  FROM keys JOIN seed ON k = trim(regexp_replace(replace(lower(nfc_normalize(station_name)), ',', ''), '\s+', ' ', 'g')) AND seed.area = other LEFT JOIN written USING (area)
), older AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, s.borough, count(DISTINCT rental_id) AS hires,
         CAST(avg(date_diff('minute', start_date, end_date)) AS DOUBLE) AS avg_duration
  FROM staged_trips t LEFT JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN station_boroughs e ON replace(t.endstation_name, ',', '') = e.station_name
  GROUP BY 1, 2
), newer AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, s.borough, count(DISTINCT rental_id) AS hires,
         CAST(avg(date_diff('minute', start_date, end_date)) AS DOUBLE) AS avg_duration
  FROM staged_trips t LEFT JOIN repaired s ON replace(t.startstation_name, ',', '') = s.station_name
  LEFT JOIN repaired e ON replace(t.endstation_name, ',', '') = e.station_name
  GROUP BY 1, 2
)
SELECT coalesce(o.year, n.year) AS year, coalesce(o.borough, n.borough) AS borough, o.hires AS hires_before, n.hires AS hires_after,
       o.avg_duration AS avg_duration_before, n.avg_duration AS avg_duration_after
FROM older o FULL JOIN newer n ON o.year = n.year AND o.borough IS NOT DISTINCT FROM n.borough
