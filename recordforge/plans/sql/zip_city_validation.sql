-- include: cleaned
SELECT c.FILE_NAME, c.ROW_NO, c.ZIPCODE, c.CITY,
       CASE WHEN NOT EXISTS (SELECT 1 FROM zip_places z WHERE z.zip = c.ZIPCODE) THEN 'unknown_zip'
            ELSE 'city_mismatch' END AS PROBLEM,
       (SELECT max(z.city) FROM zip_places z WHERE z.zip = c.ZIPCODE AND z.is_primary) AS EXPECTED_CITY
FROM complete c
WHERE NOT EXISTS (SELECT 1 FROM zip_places z WHERE z.zip = c.ZIPCODE AND z.city = c.CITY)
