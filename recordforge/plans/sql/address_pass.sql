-- recursive
-- include: cleaned
, address_multi AS (SELECT ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1),
address_coll AS (SELECT c.* FROM complete c JOIN address_multi USING (ADDRESS, CITY, ZIPCODE, FILE_NAME)),
address_once AS (SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM address_coll GROUP BY ALL HAVING count(*) = 1),
address_residual AS (SELECT c.* FROM address_coll c JOIN address_once USING (ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME)),
address_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ADDRESS, CITY, ZIPCODE ORDER BY ENTITY COLLATE "C", FILE_NAME) AS INT)
         AS ROW_NUM
  FROM address_residual
),
address_cand AS (
  SELECT 'address' AS PASS, a.ROW_NO AS ROW_NO_1, a.ENTITY AS ENTITY_1, a.ADDRESS AS ADDRESS_1, a.CITY AS CITY_1,
         a.ZIPCODE AS ZIPCODE_1, a.FILE_NAME AS FILE_NAME_1, a.ROW_NUM AS ROW_NUM_1,
         b.ROW_NO AS ROW_NO_2, b.ENTITY AS ENTITY_2, b.ADDRESS AS ADDRESS_2, b.CITY AS CITY_2, b.ZIPCODE AS ZIPCODE_2,
         b.FILE_NAME AS FILE_NAME_2, b.ROW_NUM AS ROW_NUM_2
  FROM address_ranked a JOIN address_ranked b
    ON a.ADDRESS = b.ADDRESS AND a.CITY = b.CITY AND a.ZIPCODE = b.ZIPCODE AND a.FILE_NAME = b.FILE_NAME
  WHERE a.ROW_NUM = 1 AND b.ROW_NUM = 2
), name_multi AS (SELECT ENTITY, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) > 1),
name_coll AS (SELECT c.* FROM complete c JOIN name_multi USING (ENTITY, CITY, ZIPCODE, FILE_NAME)),
name_once AS (SELECT ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME FROM name_coll GROUP BY ALL HAVING count(*) = 1),
name_residual AS (SELECT c.* FROM name_coll c JOIN name_once USING (ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME)),
name_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ADDRESS, CITY, ZIPCODE ORDER BY ENTITY COLLATE "C", FILE_NAME) AS INT)
         AS ROW_NUM
  FROM name_residual
),
name_cand AS (
  SELECT 'name' AS PASS, a.ROW_NO AS ROW_NO_1, a.ENTITY AS ENTITY_1, a.ADDRESS AS ADDRESS_1, a.CITY AS CITY_1,
         a.ZIPCODE AS ZIPCODE_1, a.FILE_NAME AS FILE_NAME_1, a.ROW_NUM AS ROW_NUM_1,
         b.ROW_NO AS ROW_NO_2, b.ENTITY AS ENTITY_2, b.ADDRESS AS ADDRESS_2, b.CITY AS CITY_2, b.ZIPCODE AS ZIPCODE_2,
         b.FILE_NAME AS FILE_NAME_2, b.ROW_NUM AS ROW_NUM_2
  FROM name_ranked a JOIN name_ranked b
    ON a.ADDRESS = b.ADDRESS AND a.CITY = b.CITY AND a.ZIPCODE = b.ZIPCODE AND a.FILE_NAME = b.FILE_NAME
  WHERE a.ROW_NUM = 1 AND b.ROW_NUM = 2
),
all_cand AS (SELECT * FROM address_cand UNION ALL SELECT * FROM name_cand),
cand AS (SELECT row_number() OVER (ORDER BY PASS, ADDRESS_1, CITY_1, ZIPCODE_1) AS pair_id, * FROM all_cand),
pairs AS (SELECT pair_id, ENTITY_1 AS a, ENTITY_2 AS b FROM cand),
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
  SELECT p.pair_id,
         CASE WHEN p.a IS NULL OR p.b IS NULL THEN 0 WHEN p.a = p.b THEN 100
              ELSE round_even(100 * (2 * s.m::DOUBLE / (length(p.a) + length(p.b))), 0)::INT END AS FUZZY_SCORE
  FROM pairs p JOIN (SELECT pair_id, sum(matched) AS m FROM seg GROUP BY pair_id) s USING (pair_id)
),
scored AS (SELECT c.*, s.FUZZY_SCORE FROM cand c JOIN scores s USING (pair_id)),
members AS (
  SELECT PASS, FILE_NAME_1 AS FILE_NAME, ROW_NO_1 AS ROW_NO, ENTITY_1 AS ENTITY, ADDRESS_1 AS ADDRESS, CITY_1 AS CITY,
         ZIPCODE_1 AS ZIPCODE, ROW_NUM_1 AS ROW_NUM, FUZZY_SCORE FROM scored
  UNION ALL
  SELECT PASS, FILE_NAME_2, ROW_NO_2, ENTITY_2, ADDRESS_2, CITY_2, ZIPCODE_2, ROW_NUM_2, FUZZY_SCORE FROM scored
),
survivors AS (SELECT * FROM members WHERE FUZZY_SCORE < 70 OR ROW_NUM = 2),
singles AS (SELECT ADDRESS, CITY, ZIPCODE, FILE_NAME FROM complete GROUP BY ALL HAVING count(*) = 1),
staged AS (
  SELECT 1 AS BATCH, c.FILE_NAME, c.ROW_NO, c.ENTITY, c.ADDRESS, c.CITY, c.ZIPCODE
  FROM complete c JOIN singles USING (ADDRESS, CITY, ZIPCODE, FILE_NAME)
  UNION ALL
  SELECT 2, FILE_NAME, NULL::BIGINT, ENTITY, ADDRESS, CITY, ZIPCODE FROM complete GROUP BY ALL HAVING count(*) > 1
  UNION ALL
  SELECT 3, FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE FROM survivors WHERE PASS = 'address'
  UNION ALL
  SELECT 4, FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE FROM survivors WHERE PASS = 'name'
),
counted AS (
  SELECT nullif(trim(ENTITY), '') AS ENTITY, nullif(trim(ADDRESS), '') AS ADDRESS, nullif(trim(CITY), '') AS CITY,
         nullif(trim(ZIPCODE), '') AS ZIPCODE, FILE_NAME, count(*) AS COUNT_OCCURRENCES
  FROM staged GROUP BY ALL
)
SELECT * FROM staged WHERE BATCH < 4
