-- include: cleaned
SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY FROM cleaned
