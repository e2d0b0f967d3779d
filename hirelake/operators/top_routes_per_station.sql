WITH r AS (
  SELECT startstation_name, endstation_name, CAST(count(DISTINCT rental_id) AS BIGINT) AS hires
  FROM staged_trips GROUP BY 1, 2
)
SELECT startstation_name,
       CAST(row_number() OVER (PARTITION BY startstation_name ORDER BY hires DESC, endstation_name) AS INTEGER) AS rank,
       endstation_name, hires
FROM r QUALIFY rank <= 5
