SELECT CAST(id AS BIGINT) AS id, borough, CAST(population AS BIGINT) AS population, coordinates FROM borough_population
