-- Current version of each source record: the latest distinct change, else the feed row.
WITH feeds AS (
  SELECT 1 AS SOURCE_ID, row_no AS ROW_NO, name1 AS NAME, address1 AS ADDRESS, city1 AS CITY, zip1 AS ZIP FROM feed_one
  UNION ALL SELECT 2, row_no, name2, address2, city2, zip2 FROM feed_two
), changes AS (SELECT DISTINCT * FROM listing_updates),
win AS (
  SELECT source_id AS SOURCE_ID, row_no AS ROW_NO, name AS NAME, address AS ADDRESS, city AS CITY, zip AS ZIP,
         update_id AS LAST_UPDATE_ID,
         row_number() OVER (PARTITION BY source_id, row_no ORDER BY sent_at NULLS FIRST, received_at, update_id) AS k,
         count(*) OVER (PARTITION BY source_id, row_no) AS n
  FROM changes
), last AS (SELECT * EXCLUDE (k, n) FROM win WHERE k = n)
SELECT * FROM last
UNION ALL
SELECT f.*, NULL::BIGINT FROM feeds f WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.SOURCE_ID = f.SOURCE_ID AND l.ROW_NO = f.ROW_NO)
