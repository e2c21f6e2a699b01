SELECT buyer_sex, category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM text_sales
WHERE is_dessert AND buyer_sex IN ('1', '2')
GROUP BY ALL
