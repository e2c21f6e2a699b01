WITH timed AS (
    SELECT *, sent_at > sold_at + INTERVAL 2 HOUR AS late FROM feed_sales WHERE sold_at IS NOT NULL
)
SELECT category, date_trunc('hour', sold_at) AS hour_start,
    count(*) FILTER (NOT late) AS line_count,
    sum(if(late, 0, units))::BIGINT AS total_count,
    sum(if(late, 0, amount))::BIGINT AS total_price,
    count(*) FILTER (late) AS late_lines
FROM timed
GROUP BY ALL
