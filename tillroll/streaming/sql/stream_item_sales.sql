SELECT category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price,
    max(sent_at) AS last_sent_at
FROM feed_sales
WHERE is_dessert
GROUP BY ALL
