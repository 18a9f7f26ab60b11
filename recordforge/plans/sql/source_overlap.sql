-- include: cleaned
SELECT ENTITY, ADDRESS, CITY, ZIPCODE, count(*) FILTER (WHERE FILE_NAME = 1) AS N_SOURCE_1,
       count(*) FILTER (WHERE FILE_NAME = 2) AS N_SOURCE_2
FROM complete GROUP BY ALL HAVING N_SOURCE_1 > 0 AND N_SOURCE_2 > 0
