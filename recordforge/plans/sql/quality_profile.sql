-- Raw value profile per source and field.
WITH raw AS (
  SELECT 1 AS FILE_NAME, 'ENTITY' AS FIELD, name1 AS v FROM feed_one UNION ALL
  SELECT 1, 'ADDRESS', address1 FROM feed_one UNION ALL SELECT 1, 'CITY', city1 FROM feed_one UNION ALL
  SELECT 1, 'ZIPCODE', zip1 FROM feed_one UNION ALL
  SELECT 2, 'ENTITY', name2 FROM feed_two UNION ALL SELECT 2, 'ADDRESS', address2 FROM feed_two UNION ALL
  SELECT 2, 'CITY', city2 FROM feed_two UNION ALL SELECT 2, 'ZIPCODE', zip2 FROM feed_two
), flagged AS (
  SELECT *, v IS NOT NULL AND upper(regexp_replace(v, '^[ \t\n\r\f\x0B\xA0]+|[ \t\n\r\f\x0B\xA0]+$', '', 'g'))
            IN ('', 'NAN') AS sentinel
  FROM raw
), real AS (SELECT *, v IS NOT NULL AND NOT sentinel AS is_real FROM flagged)
SELECT FILE_NAME, FIELD, count(*) AS ROWS, count(*) FILTER (WHERE v IS NULL) AS NULLS,
       count(*) FILTER (WHERE sentinel) AS SENTINELS,
       count(*) FILTER (WHERE is_real AND regexp_matches(v, '^[ \t\n\r\f\x0B\xA0]|[ \t\n\r\f\x0B\xA0]$|[ \t\n\r\f\x0B\xA0]{2}')) AS STRAY_SPACE,
       count(*) FILTER (WHERE is_real AND regexp_matches(v, '[^A-Za-z0-9 ]')) AS SPECIAL,
       count(*) FILTER (WHERE is_real AND regexp_matches(v, '\p{Ll}')) AS NOT_UPPER,
       CASE WHEN FIELD = 'ZIPCODE' THEN count(*) FILTER (WHERE is_real AND NOT regexp_matches(v, '^[0-9]{5}$')) END AS BAD_ZIP
FROM real GROUP BY FILE_NAME, FIELD
