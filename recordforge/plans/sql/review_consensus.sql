WITH o AS (
  SELECT CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN left_source ELSE right_source END AS FILE_NAME_1,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN left_row ELSE right_row END AS ROW_NO_1,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN right_source ELSE left_source END AS FILE_NAME_2,
         CASE WHEN (left_source, left_row) <= (right_source, right_row) THEN right_row ELSE left_row END AS ROW_NO_2,
         decision
  FROM review_decisions
)
SELECT FILE_NAME_1, ROW_NO_1, FILE_NAME_2, ROW_NO_2, count(*) AS N_REVIEWS,
       count(*) FILTER (WHERE decision = 'match') AS N_MATCH, count(*) FILTER (WHERE decision = 'no_match') AS N_NO_MATCH,
       CASE WHEN N_MATCH > N_NO_MATCH THEN 'match' WHEN N_NO_MATCH > N_MATCH THEN 'no_match' ELSE 'unsure' END AS VERDICT
FROM o GROUP BY ALL
