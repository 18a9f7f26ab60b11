-- Source 2 conformed to the common layout.
-- include: cleaned
SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE FROM ingested WHERE FILE_NAME = 2
