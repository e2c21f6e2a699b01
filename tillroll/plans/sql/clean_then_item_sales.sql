SELECT category, clean_name AS item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM text_sales
WHERE is_dessert
GROUP BY category, clean_name
