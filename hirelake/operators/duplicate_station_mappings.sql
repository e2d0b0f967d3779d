SELECT station_name, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(borough))) AS boroughs,
       count(DISTINCT borough) > 1 AS conflicting
FROM station_boroughs GROUP BY 1 HAVING count(*) > 1
