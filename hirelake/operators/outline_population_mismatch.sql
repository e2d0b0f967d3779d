WITH o AS (SELECT DISTINCT District AS name FROM borough_outlines),
p AS (SELECT DISTINCT borough AS name FROM borough_population)
SELECT o.name, 'outline_only' AS side,
       (SELECT min(p.name) FROM p WHERE replace(lower(trim(p.name)), '&', 'and') = replace(lower(trim(o.name)), '&', 'and')) AS near_match
FROM o WHERE o.name NOT IN (SELECT name FROM p)
UNION ALL
SELECT p.name, 'population_only',
       (SELECT min(o.name) FROM o WHERE replace(lower(trim(o.name)), '&', 'and') = replace(lower(trim(p.name)), '&', 'and'))
FROM p WHERE p.name NOT IN (SELECT name FROM o)
