WITH records AS (
  SELECT fields, list_transform(names, lambda n: CASE
      WHEN lower(n) IN ('bike id', 'bike number') THEN 'bike'
      WHEN lower(n) = 'start date' THEN 'start' WHEN lower(n) = 'end date' THEN 'end'
      WHEN lower(n) IN ('startstation name', 'start station', 'start station name') THEN 'from'
      WHEN lower(n) IN ('endstation name', 'end station', 'end station name') THEN 'to' END) AS c
  FROM lake_rows
), texts AS (
  SELECT fields[list_position(c, 'bike')] AS bike, fields[list_position(c, 'from')] AS f, fields[list_position(c, 'to')] AS t,
         try_strptime(trim(fields[list_position(c, 'start')]), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS s,
         try_strptime(trim(fields[list_position(c, 'end')]), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS e
  FROM records
), hires AS (
  SELECT DISTINCT bike, s, e, trim(regexp_replace(replace(lower(nfc_normalize(f)), ',', ''), '\s+', ' ', 'g')) AS f, trim(regexp_replace(replace(lower(nfc_normalize(t)), ',', ''), '\s+', ' ', 'g')) AS t
  FROM texts WHERE bike <> '' AND trim(f) <> '' AND trim(t) <> '' AND s IS NOT NULL AND e IS NOT NULL
), pairs AS (
  SELECT bike, lag(t) OVER (PARTITION BY bike ORDER BY s, e, f, t) AS from_station, f AS to_station FROM hires
)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT bike) AS bikes
FROM pairs WHERE from_station <> to_station GROUP BY ALL
