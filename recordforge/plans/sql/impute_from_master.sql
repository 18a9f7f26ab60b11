-- include: corrected
, q AS (
  SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY AS ENTITY, CLEAN_ADDRESS AS ADDRESS, CITY, ZIPCODE FROM corrected
  WHERE (CLEAN_ENTITY IS NULL)::INT + (CLEAN_ADDRESS IS NULL)::INT + (CITY IS NULL)::INT + (ZIPCODE IS NULL)::INT = 1
)
SELECT q.FILE_NAME, q.ROW_NO, 'ENTITY' AS FIELD, min(r.ENTITY) AS VALUE FROM q JOIN records r USING (ADDRESS, CITY, ZIPCODE)
WHERE q.ENTITY IS NULL GROUP BY q.FILE_NAME, q.ROW_NO HAVING count(DISTINCT r.ENTITY) = 1
UNION ALL
SELECT q.FILE_NAME, q.ROW_NO, 'ADDRESS', min(r.ADDRESS) FROM q JOIN records r USING (ENTITY, CITY, ZIPCODE)
WHERE q.ADDRESS IS NULL GROUP BY q.FILE_NAME, q.ROW_NO HAVING count(DISTINCT r.ADDRESS) = 1
UNION ALL
SELECT q.FILE_NAME, q.ROW_NO, 'CITY', min(r.CITY) FROM q JOIN records r USING (ENTITY, ADDRESS, ZIPCODE)
WHERE q.CITY IS NULL GROUP BY q.FILE_NAME, q.ROW_NO HAVING count(DISTINCT r.CITY) = 1
UNION ALL
SELECT q.FILE_NAME, q.ROW_NO, 'ZIPCODE', min(r.ZIPCODE) FROM q JOIN records r USING (ENTITY, ADDRESS, CITY)
WHERE q.ZIPCODE IS NULL GROUP BY q.FILE_NAME, q.ROW_NO HAVING count(DISTINCT r.ZIPCODE) = 1
