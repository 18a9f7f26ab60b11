WITH feeds AS (
  SELECT 1 AS SOURCE_ID, row_no AS ROW_NO, name1 AS NAME, address1 AS ADDRESS, city1 AS CITY, zip1 AS ZIP FROM feed_one
  UNION ALL SELECT 2, row_no, name2, address2, city2, zip2 FROM feed_two
), changes AS (SELECT DISTINCT * FROM listing_updates),
versions AS (
  SELECT source_id AS SOURCE_ID, row_no AS ROW_NO,
         CAST(row_number() OVER (PARTITION BY source_id, row_no ORDER BY sent_at NULLS FIRST, received_at, update_id) AS INT) AS VERSION,
         update_id AS UPDATE_ID, name AS NAME, address AS ADDRESS, city AS CITY, zip AS ZIP, sent_at AS VALID_FROM
  FROM changes
  UNION ALL
  SELECT f.SOURCE_ID, f.ROW_NO, 0, NULL, f.NAME, f.ADDRESS, f.CITY, f.ZIP, NULL::TIMESTAMP FROM feeds f
  WHERE EXISTS (SELECT 1 FROM changes c WHERE c.source_id = f.SOURCE_ID AND c.row_no = f.ROW_NO)
)
SELECT *, lead(VALID_FROM) OVER w AS VALID_TO, lead(VERSION) OVER w IS NULL AS IS_CURRENT
FROM versions WINDOW w AS (PARTITION BY SOURCE_ID, ROW_NO ORDER BY VERSION)
