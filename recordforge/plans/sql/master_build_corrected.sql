-- recursive
-- include: corrected
, rid AS (SELECT *, FILE_NAME::BIGINT * 1099511627776 + ROW_NO AS id FROM records),
n_rp AS (
  SELECT x.id AS src, y.id AS dst, least(x.ENTITY COLLATE "C", y.ENTITY COLLATE "C") AS a,
         greatest(x.ENTITY COLLATE "C", y.ENTITY COLLATE "C") AS b
  FROM rid x JOIN rid y ON x.ADDRESS = y.ADDRESS AND x.CITY = y.CITY AND x.ZIPCODE = y.ZIPCODE WHERE x.id < y.id
),
n_pairs AS (SELECT row_number() OVER (ORDER BY a, b) AS pair_id, a, b FROM (SELECT DISTINCT a, b FROM n_rp)),
n_seg(pair_id, a, b, matched) AS (
  SELECT pair_id, a, b, 0::BIGINT FROM n_pairs
  UNION ALL
  SELECT pair_id,
         CASE side WHEN 0 THEN left(a, strpos(a, m) - 1) ELSE substr(a, strpos(a, m) + length(m)) END,
         CASE side WHEN 0 THEN left(b, strpos(b, m) - 1) ELSE substr(b, strpos(b, m) + length(m)) END,
         CASE side WHEN 0 THEN length(m) ELSE 0 END
  FROM (SELECT pair_id, a, b,
               list_filter(flatten(list_transform(range(least(length(a), length(b)), 0, -1),
                 lambda n: list_transform(range(1, length(a) - n + 2), lambda i: substr(a, i, n)))),
                 lambda x: contains(b, x))[1] AS m
        FROM n_seg WHERE a <> '' AND b <> '') t, (VALUES (0), (1)) sides(side)
  WHERE m IS NOT NULL
),
n_scores AS (
  SELECT p.a, p.b,
         CASE WHEN p.a = p.b THEN 100
              ELSE round_even(100 * (2 * s.m::DOUBLE / (length(p.a) + length(p.b))), 0)::INT END AS SCORE
  FROM n_pairs p JOIN (SELECT pair_id, sum(matched) AS m FROM n_seg GROUP BY pair_id) s USING (pair_id)
),
housed AS (SELECT *, regexp_extract(ADDRESS, '^([0-9]+)', 1) AS HOUSE FROM rid),
a_rp AS (
  SELECT x.id AS src, y.id AS dst, least(x.ADDRESS COLLATE "C", y.ADDRESS COLLATE "C") AS a,
         greatest(x.ADDRESS COLLATE "C", y.ADDRESS COLLATE "C") AS b
  FROM housed x JOIN housed y ON x.ENTITY = y.ENTITY AND x.CITY = y.CITY AND x.ZIPCODE = y.ZIPCODE AND x.HOUSE = y.HOUSE
  WHERE x.HOUSE <> '' AND x.id < y.id
),
a_pairs AS (SELECT row_number() OVER (ORDER BY a, b) AS pair_id, a, b FROM (SELECT DISTINCT a, b FROM a_rp)),
a_seg(pair_id, a, b, matched) AS (
  SELECT pair_id, a, b, 0::BIGINT FROM a_pairs
  UNION ALL
  SELECT pair_id,
         CASE side WHEN 0 THEN left(a, strpos(a, m) - 1) ELSE substr(a, strpos(a, m) + length(m)) END,
         CASE side WHEN 0 THEN left(b, strpos(b, m) - 1) ELSE substr(b, strpos(b, m) + length(m)) END,
         CASE side WHEN 0 THEN length(m) ELSE 0 END
  FROM (SELECT pair_id, a, b,
               list_filter(flatten(list_transform(range(least(length(a), length(b)), 0, -1),
                 lambda n: list_transform(range(1, length(a) - n + 2), lambda i: substr(a, i, n)))),
                 lambda x: contains(b, x))[1] AS m
        FROM a_seg WHERE a <> '' AND b <> '') t, (VALUES (0), (1)) sides(side)
  WHERE m IS NOT NULL
),
a_scores AS (
  SELECT p.a, p.b,
         CASE WHEN p.a = p.b THEN 100
              ELSE round_even(100 * (2 * s.m::DOUBLE / (length(p.a) + length(p.b))), 0)::INT END AS SCORE
  FROM a_pairs p JOIN (SELECT pair_id, sum(matched) AS m FROM a_seg GROUP BY pair_id) s USING (pair_id)
),
edges AS (
  SELECT r.src, r.dst FROM n_rp r JOIN n_scores s USING (a, b) WHERE s.SCORE >= 70
  UNION SELECT r.src, r.dst FROM a_rp r JOIN a_scores s USING (a, b) WHERE s.SCORE >= 70
),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(v, w) AS (
  SELECT id, id FROM rid
  UNION
  SELECT r.v, u.dst FROM reach r JOIN und u ON r.w = u.src
),
grp AS (SELECT v AS id, min(w) AS g FROM reach GROUP BY v),
members AS (SELECT rid.*, grp.g FROM rid JOIN grp USING (id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g ORDER BY length(ENTITY) DESC, ENTITY COLLATE "C", ADDRESS COLLATE "C",
                                CITY COLLATE "C", ZIPCODE COLLATE "C", id) AS k
  FROM members
),
master AS (
  SELECT row_number() OVER (ORDER BY s.ENTITY COLLATE "C", s.ADDRESS COLLATE "C", s.CITY COLLATE "C", s.ZIPCODE COLLATE "C") AS ID,
         s.g, s.id AS survivor, s.ENTITY, s.ADDRESS, s.CITY, s.ZIPCODE,
         (SELECT list_sort(list(DISTINCT m.FILE_NAME)) FROM members m WHERE m.g = s.g) AS SOURCES,
         (SELECT count(*) FROM members m WHERE m.g = s.g) AS COUNT_OCCURRENCES
  FROM ranked s WHERE k = 1
)
SELECT ID, ENTITY, ADDRESS, CITY, ZIPCODE, SOURCES, COUNT_OCCURRENCES FROM master
