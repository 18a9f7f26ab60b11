-- include: cleaned
SELECT FILE_NAME, ROW_NO, ZIPCODE FROM basic
