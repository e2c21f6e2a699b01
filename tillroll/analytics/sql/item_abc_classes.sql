WITH items AS (
    SELECT category, item_name, sum(amount)::BIGINT AS total_price
    FROM records
    WHERE category <> '' AND item_name <> ''
    GROUP BY ALL
    HAVING sum(amount) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS item_rank, sum(total_price) OVER best_first AS so_far,
        sum(total_price) OVER (PARTITION BY category) AS revenue
    FROM items
    WINDOW best_first AS (PARTITION BY category ORDER BY total_price DESC, item_name)
)
SELECT category, item_name, total_price, item_rank, so_far / revenue AS cumulative_share,
    CASE WHEN 10 * (so_far - total_price) < 7 * revenue THEN 'A'
        WHEN 10 * (so_far - total_price) < 9 * revenue THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
