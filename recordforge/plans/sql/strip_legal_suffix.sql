-- include: cleaned
SELECT FILE_NAME, ROW_NO, ENTITY, STRIPPED_ENTITY FROM cleaned
