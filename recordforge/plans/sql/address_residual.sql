-- include: cleaned
, multi AS (SELECT ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1),
coll AS (SELECT c.* FROM complete c JOIN multi USING (ADDRESS, CITY, ZIPCODE, FILE_NAME)),
once AS (SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM coll GROUP BY ALL HAVING count(*) = 1)
SELECT c.FILE_NAME, c.ROW_NO, c.ENTITY, c.ADDRESS, c.CITY, c.ZIPCODE
FROM coll c JOIN once USING (ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME)
