-- include: cleaned
, pairs AS (
  SELECT ZIPCODE, CITY, count(*) AS ROWS FROM basic
  WHERE CITY IS NOT NULL AND CITY <> '' AND ZIPCODE IS NOT NULL AND ZIPCODE <> '' GROUP BY ALL
)
SELECT ZIPCODE, CITY, ROWS FROM pairs WHERE ZIPCODE IN (SELECT ZIPCODE FROM pairs GROUP BY 1 HAVING count(*) >= 2)
