WITH products AS (
    SELECT jan_code, clean_name AS item_name, maker, category_code, category,
        min(load_no) AS first_load, count(*) AS fact_count,
        sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
    FROM (SELECT *, 1 AS load_no FROM text_sales
        UNION ALL BY NAME SELECT *, 2 AS load_no FROM feed_sales)
    WHERE sold_at IS NOT NULL
    GROUP BY jan_code, clean_name, maker, category_code, category)
SELECT row_number() OVER (
    ORDER BY first_load, jan_code, item_name, maker, category_code, category) AS product_key, *
FROM products
