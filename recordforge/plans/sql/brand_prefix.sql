-- include: cleaned
SELECT FILE_NAME, ROW_NO, BRAND_ENTITY FROM cleaned
