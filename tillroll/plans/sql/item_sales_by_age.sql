SELECT buyer_age, category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM text_sales
WHERE is_dessert AND buyer_age IN ('1', '2', '3', '4')
GROUP BY ALL
