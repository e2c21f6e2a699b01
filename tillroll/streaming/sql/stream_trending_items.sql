WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, sold_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        category, item_name, units
    FROM feed_records
    WHERE is_dessert AND item_name <> '' AND sold_at IS NOT NULL AND units IS NOT NULL
)
SELECT window_start, category,
    (row_number() OVER (PARTITION BY window_start, category
        ORDER BY sum(units) DESC, item_name))::INTEGER AS item_rank,
    item_name, sum(units)::BIGINT AS total_count
FROM windowed
GROUP BY window_start, category, item_name
HAVING sum(units) > 0
QUALIFY item_rank <= 5
