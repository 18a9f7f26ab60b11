-- include: cleaned
SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE FROM basic
