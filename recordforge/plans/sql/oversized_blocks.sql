-- include: corrected
SELECT ADDRESS, CITY, ZIPCODE, count(*) AS ROWS, CAST(count(DISTINCT FILE_NAME) AS INT) AS N_SOURCES,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS PAIRS
FROM records GROUP BY ALL HAVING count(*) > 50
