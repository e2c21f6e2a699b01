SELECT category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price, sale_month
FROM text_sales
WHERE is_dessert
GROUP BY ALL
