WITH requested AS (
    SELECT category FROM report_requests WHERE report_name = 'item' AND category <> ''
), stored AS (
    SELECT category, item_name, units, amount FROM text_sales
    WHERE is_dessert AND category NOT IN (SELECT category FROM requested)
    UNION ALL
    SELECT category, item_name, units, amount FROM feed_sales
    WHERE category IN (SELECT category FROM requested)
)
SELECT category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM stored
GROUP BY ALL
