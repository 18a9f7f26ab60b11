-- include: cleaned
SELECT FILE_NAME, ROW_NO, ADDRESS, CLEAN_ADDRESS FROM cleaned
