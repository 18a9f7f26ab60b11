-- include: cleaned
SELECT trim(STRIPPED_ENTITY) AS ENTITY, count(*) AS OCCURRENCES, CAST(count(DISTINCT FILE_NAME) AS INT) AS N_SOURCES
FROM cleaned WHERE STRIPPED_ENTITY IS NOT NULL AND trim(STRIPPED_ENTITY) <> ''
GROUP BY 1 HAVING count(*) > 200
