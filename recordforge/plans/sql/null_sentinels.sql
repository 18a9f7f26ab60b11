-- Source 1 with its sentinel strings nulled.
-- include: cleaned
SELECT ROW_NO, ENTITY AS NAME, ADDRESS, CITY, ZIPCODE AS ZIP FROM ingested WHERE FILE_NAME = 1
