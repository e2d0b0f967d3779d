WITH g AS (
  SELECT year(t.start_date) AS year, s.borough, count(DISTINCT t.rental_id) AS hires
  FROM staged_trips t JOIN station_boroughs s ON replace(t.startstation_name, ',', '') = s.station_name
  GROUP BY 1, 2
), b AS (SELECT borough, CAST(sum(hires) AS BIGINT) AS hires FROM g GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hires DESC, borough) AS INTEGER) AS rank, borough, hires
FROM b QUALIFY rank <= 10
