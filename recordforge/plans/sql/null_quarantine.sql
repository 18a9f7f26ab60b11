-- One row per cleaned record and missing field.
-- include: cleaned
, projected AS (
  SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY AS ENTITY, CLEAN_ADDRESS AS ADDRESS, CITY, ZIPCODE FROM cleaned
)
SELECT 'ENTITY' AS FIELD, * FROM projected WHERE ENTITY IS NULL
UNION ALL SELECT 'ADDRESS', * FROM projected WHERE ADDRESS IS NULL
UNION ALL SELECT 'CITY', * FROM projected WHERE CITY IS NULL
UNION ALL SELECT 'ZIPCODE', * FROM projected WHERE ZIPCODE IS NULL
