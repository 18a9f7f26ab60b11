-- include: cleaned
SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1
