-- include: cleaned
, multi AS (SELECT ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1)
SELECT c.FILE_NAME, c.ROW_NO, c.ENTITY, c.ADDRESS, c.CITY, c.ZIPCODE
FROM complete c JOIN multi s USING (ADDRESS, CITY, ZIPCODE, FILE_NAME)
