-- Both feeds conformed to the common layout, sentinel strings nulled.
-- include: cleaned
SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE FROM ingested
