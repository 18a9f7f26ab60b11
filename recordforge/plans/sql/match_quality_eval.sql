-- recursive
-- include: cleaned
,
o AS (
  SELECT CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN left_source ELSE right_source END AS f1,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN left_row ELSE right_row END AS r1,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN right_source ELSE left_source END AS f2,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN right_row ELSE left_row END AS r2,
         decision FROM review_decisions
),
cons AS (
  SELECT f1, r1, f2, r2, count(*) FILTER (WHERE decision = 'match') AS nm, count(*) FILTER (WHERE decision = 'no_match') AS nn
  FROM o GROUP BY ALL
),
lab AS (
  SELECT c.*, nm > nn AS pos, l.CLEAN_ENTITY AS el, g.CLEAN_ENTITY AS er FROM cons c
  LEFT JOIN cleaned l ON l.FILE_NAME = c.f1 AND l.ROW_NO = c.r1
  LEFT JOIN cleaned g ON g.FILE_NAME = c.f2 AND g.ROW_NO = c.r2
  WHERE nm <> nn
),
pairs AS (
  SELECT row_number() OVER (ORDER BY a, b) AS pair_id, a, b
  FROM (SELECT DISTINCT least(el COLLATE "C", er COLLATE "C") AS a, greatest(el COLLATE "C", er COLLATE "C") AS b FROM lab
        WHERE el IS NOT NULL AND er IS NOT NULL)
),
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
  SELECT p.a, p.b,
         CASE WHEN p.a IS NULL OR p.b IS NULL THEN 0 WHEN p.a = p.b THEN 100
              ELSE round_even(100 * (2 * s.m::DOUBLE / (length(p.a) + length(p.b))), 0)::INT END AS SCORE
  FROM pairs p JOIN (SELECT pair_id, sum(matched) AS m FROM seg GROUP BY pair_id) s USING (pair_id)
),
scored AS (
  SELECT lab.*, CASE WHEN el IS NULL OR er IS NULL THEN 0 ELSE coalesce(s.SCORE, 0) END AS NAME_SCORE FROM lab
  LEFT JOIN scores s ON s.a = least(el COLLATE "C", er COLLATE "C") AND s.b = greatest(el COLLATE "C", er COLLATE "C")
),
cm AS (
  SELECT count(*) FILTER (WHERE NAME_SCORE >= 70 AND pos) AS TP, count(*) FILTER (WHERE NAME_SCORE >= 70 AND NOT pos) AS FP,
         count(*) FILTER (WHERE NAME_SCORE < 70 AND pos) AS FN, count(*) FILTER (WHERE NAME_SCORE < 70 AND NOT pos) AS TN
  FROM scored
)
SELECT 70 AS THRESHOLD, TP, FP, FN, TN,
       CASE WHEN TP + FP > 0 THEN TP / (TP + FP) END AS PRECISION, CASE WHEN TP + FN > 0 THEN TP / (TP + FN) END AS RECALL
FROM cm
