WITH g AS (
  SELECT CAST(year(start_date) AS BIGINT) AS year, CAST(count(DISTINCT rental_id) AS BIGINT) AS hires,
         CAST(count(DISTINCT rental_id) FILTER (WHERE startstation_name = endstation_name) AS BIGINT) AS round_trips
  FROM staged_trips GROUP BY 1
)
SELECT year, hires, round_trips, CAST(round_trips AS DOUBLE) / hires AS share FROM g
