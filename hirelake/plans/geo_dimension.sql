SELECT o.District AS borough, o.Geometry AS geometry, CAST(p.population AS BIGINT) AS population
FROM borough_outlines o LEFT JOIN borough_population p ON o.District = p.borough
