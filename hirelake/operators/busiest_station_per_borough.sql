WITH g AS (
  SELECT s.borough, t.startstation_name, CAST(count(DISTINCT t.rental_id) AS BIGINT) AS hires
  FROM staged_trips t JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
)
SELECT borough, startstation_name, hires FROM g
QUALIFY row_number() OVER (PARTITION BY borough ORDER BY hires DESC, startstation_name) = 1
