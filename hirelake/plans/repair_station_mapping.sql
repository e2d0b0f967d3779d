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
)
SELECT station_name, borough FROM repaired
