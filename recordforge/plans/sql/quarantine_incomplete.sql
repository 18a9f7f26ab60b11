-- include: corrected
SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY AS ENTITY, CLEAN_ADDRESS AS ADDRESS, CITY, ZIPCODE,
       list_filter(['ENTITY', 'ADDRESS', 'CITY', 'ZIPCODE'],
                   lambda f: (f = 'ENTITY' AND CLEAN_ENTITY IS NULL) OR (f = 'ADDRESS' AND CLEAN_ADDRESS IS NULL)
                             OR (f = 'CITY' AND CITY IS NULL) OR (f = 'ZIPCODE' AND ZIPCODE IS NULL)) AS MISSING
FROM corrected
WHERE CLEAN_ENTITY IS NULL OR CLEAN_ADDRESS IS NULL OR CITY IS NULL OR ZIPCODE IS NULL
