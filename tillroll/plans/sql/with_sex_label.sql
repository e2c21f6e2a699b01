SELECT buyer_sex, category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price,
    CASE buyer_sex WHEN '1' THEN '男性' ELSE '女性' END AS sex_label
FROM records
WHERE is_dessert AND buyer_sex IN ('1', '2') AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
