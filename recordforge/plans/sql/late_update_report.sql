WITH d AS (SELECT DISTINCT * FROM listing_updates),
r AS (SELECT batch_no, count(*) AS ROWS FROM listing_updates GROUP BY 1),
u AS (
  SELECT batch_no, count(*) AS UPDATES,
         count(*) FILTER (WHERE received_at > sent_at + INTERVAL 24 HOUR) AS LATE,
         count(*) FILTER (WHERE sent_at IS NULL) AS NULL_SENT,
         max(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000))::BIGINT AS MAX_DELAY_S
  FROM d GROUP BY 1
)
SELECT r.batch_no AS BATCH_NO, ROWS, UPDATES, ROWS - UPDATES AS REPLAYS, LATE, NULL_SENT, MAX_DELAY_S
FROM r JOIN u USING (batch_no)
