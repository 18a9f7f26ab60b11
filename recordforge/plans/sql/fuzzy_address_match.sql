-- recursive
-- include: corrected
,
housed AS (SELECT *, regexp_extract(ADDRESS, '^([0-9]+)', 1) AS HOUSE FROM records),
rp AS (
  SELECT x.FILE_NAME AS FILE_NAME_1, x.ROW_NO AS ROW_NO_1, y.FILE_NAME AS FILE_NAME_2, y.ROW_NO AS ROW_NO_2,
         x.ADDRESS AS ADDRESS_1, y.ADDRESS AS ADDRESS_2,
         least(x.ADDRESS COLLATE "C", y.ADDRESS COLLATE "C") AS a, greatest(x.ADDRESS COLLATE "C", y.ADDRESS COLLATE "C") AS b
  FROM housed x JOIN housed y ON x.ENTITY = y.ENTITY AND x.CITY = y.CITY AND x.ZIPCODE = y.ZIPCODE AND x.HOUSE = y.HOUSE
  WHERE x.HOUSE <> '' AND (x.FILE_NAME, x.ROW_NO) < (y.FILE_NAME, y.ROW_NO)
),
pairs AS (SELECT row_number() OVER (ORDER BY a, b) AS pair_id, a, b FROM (SELECT DISTINCT a, b FROM rp)),
seg(pair_id, a, b, matched) AS (
  SELECT pair_id, a, b, 0::BIGINT FROM pairs
  UNION ALL
  SELECT pair_id,
         CASE side WHEN 0 THEN left(a, strpos(a, m) - 1) ELSE substr(a, strpos(a, m) + length(m)) END,
         CASE side WHEN 0 THEN left(b, strpos(b, m) - 1) ELSE substr(b, strpos(b, m) + length(m)) END,
         CASE side WHEN 0 THEN length(m) ELSE 0 END
  FROM (SELECT pair_id, a, b,
               list_filter(flatten(list_transform(range(least(length(a), length(b)), 0, -1),
                 lambda n: list_transform(range(1, length(a) - n + 2), lambda i: substr(a, i, n)))),
                 lambda x: contains(b, x))[1] AS m
        FROM seg WHERE a <> '' AND b <> '') t, (VALUES (0), (1)) sides(side)
  WHERE m IS NOT NULL
),
scores AS (
  SELECT p.pair_id, p.a, p.b,
         CASE WHEN p.a IS NULL OR p.b IS NULL THEN 0 WHEN p.a = p.b THEN 100
              ELSE round_even(100 * (2 * s.m::DOUBLE / (length(p.a) + length(p.b))), 0)::INT END AS SCORE
  FROM pairs p JOIN (SELECT pair_id, sum(matched) AS m FROM seg GROUP BY pair_id) s USING (pair_id)
),
scored AS (SELECT rp.*, s.SCORE FROM rp JOIN scores s ON rp.a = s.a AND rp.b = s.b)
SELECT FILE_NAME_1, ROW_NO_1, FILE_NAME_2, ROW_NO_2, ADDRESS_1, ADDRESS_2, SCORE AS ADDRESS_SCORE FROM scored WHERE SCORE >= 70
