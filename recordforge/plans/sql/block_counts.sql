-- Row counts of address blocks and name blocks, per source.
-- include: cleaned
SELECT 'address' AS KEY_KIND, NULL::VARCHAR AS ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME, count(*) AS ROWS
FROM complete GROUP BY ADDRESS, CITY, ZIPCODE, FILE_NAME
UNION ALL
SELECT 'name', ENTITY, NULL::VARCHAR, CITY, ZIPCODE, FILE_NAME, count(*) FROM complete
GROUP BY ENTITY, CITY, ZIPCODE, FILE_NAME
