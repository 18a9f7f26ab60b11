-- Exact repeats found through name blocks.
-- include: cleaned
, multi AS (SELECT ENTITY, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1),
coll AS (SELECT c.* FROM complete c JOIN multi USING (ENTITY, CITY, ZIPCODE, FILE_NAME))
SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM coll GROUP BY ALL HAVING count(*) > 1
