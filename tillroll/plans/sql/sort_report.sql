SELECT category, item_name, sale_hour,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM records
WHERE is_dessert AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
