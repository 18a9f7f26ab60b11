-- include: cleaned
SELECT FILE_NAME, ROW_NO, ENTITY, CLEAN_ENTITY FROM cleaned
