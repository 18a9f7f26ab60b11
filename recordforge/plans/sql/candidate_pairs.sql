-- Rank 1 joined to rank 2 of the same source at each address.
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
SELECT a.ROW_NO AS ROW_NO_1, a.ENTITY AS ENTITY_1, a.ADDRESS AS ADDRESS_1, a.CITY AS CITY_1, a.ZIPCODE AS ZIPCODE_1,
       a.FILE_NAME AS FILE_NAME_1, a.ROW_NUM AS ROW_NUM_1,
       b.ROW_NO AS ROW_NO_2, b.ENTITY AS ENTITY_2, b.ADDRESS AS ADDRESS_2, b.CITY AS CITY_2, b.ZIPCODE AS ZIPCODE_2,
       b.FILE_NAME AS FILE_NAME_2, b.ROW_NUM AS ROW_NUM_2
FROM ranked a JOIN ranked b
  ON a.ADDRESS = b.ADDRESS AND a.CITY = b.CITY AND a.ZIPCODE = b.ZIPCODE AND a.FILE_NAME = b.FILE_NAME
WHERE a.ROW_NUM = 1 AND b.ROW_NUM = 2
