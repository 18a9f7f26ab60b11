-- include: cleaned
, multi AS (SELECT ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1),
coll AS (SELECT c.* FROM complete c JOIN multi USING (ADDRESS, CITY, ZIPCODE, FILE_NAME)),
once AS (SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM coll GROUP BY ALL HAVING count(*) = 1),
residual AS (SELECT c.* FROM coll c JOIN once USING (ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ADDRESS, CITY, ZIPCODE ORDER BY ENTITY COLLATE "C", FILE_NAME) AS INT)
         AS ROW_NUM
  FROM residual
)
SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE, ROW_NUM FROM ranked
