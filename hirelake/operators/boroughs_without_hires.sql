WITH geo AS (
  SELECT DISTINCT o.District AS borough, CAST(p.population AS BIGINT) AS population
  FROM borough_outlines o LEFT JOIN borough_population p ON o.District = p.borough
), used AS (
  SELECT DISTINCT s.borough
  FROM staged_trips t JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
)
SELECT borough, population FROM geo WHERE borough NOT IN (SELECT borough FROM used)
