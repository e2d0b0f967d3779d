SELECT rental_id, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(export_id))) AS exports,
       count(DISTINCT (start_date, end_date, startstation_name, endstation_name)) = 1 AS identical_copies
FROM staged_trips GROUP BY 1 HAVING count(*) > 1
