WITH t AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, rental_id,
         replace(startstation_name, ',', '') IN (SELECT station_name FROM station_boroughs) AS mapped
  FROM staged_trips
), g AS (
  SELECT year, CAST(count(DISTINCT rental_id) AS BIGINT) AS hires,
         CAST(count(DISTINCT rental_id) FILTER (WHERE mapped) AS BIGINT) AS mapped_hires
  FROM t GROUP BY 1
)
SELECT year, hires, mapped_hires, hires - mapped_hires AS unmapped_hires,
       CAST(mapped_hires AS DOUBLE) / hires AS mapped_share FROM g
