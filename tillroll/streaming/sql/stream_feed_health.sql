WITH judged AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, message_id,
        coalesce(field_count >= 20, false) AS complete,
        CASE WHEN complete THEN date_diff('second', sold_at, date_trunc('second', sent_at)) END
            AS delay
    FROM feed_records
), copies AS (
    SELECT message_id, count(*) AS n FROM receipt_feed GROUP BY message_id
)
SELECT hour_start, sum(n)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (complete AND delay IS NULL) AS bad_times,
    count(*) FILTER (delay > 300) AS delayed, max(delay) AS max_delay_seconds
FROM judged JOIN copies USING (message_id)
GROUP BY hour_start
