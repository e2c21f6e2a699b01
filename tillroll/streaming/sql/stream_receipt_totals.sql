WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY receipt_id ORDER BY sent_at)
        + INTERVAL 30 MINUTE AS opens
    FROM feed_sales
    WHERE receipt_id <> ''
), bursts AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY receipt_id ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT receipt_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS line_count, sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM bursts
GROUP BY receipt_id, burst
