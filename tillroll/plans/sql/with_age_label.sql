SELECT buyer_age, category, item_name,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price,
    CASE buyer_age WHEN '1' THEN '1子供' WHEN '2' THEN '2若者' WHEN '3' THEN '3大人'
        WHEN '4' THEN '4実年' ELSE buyer_age END AS age_label
FROM records
WHERE is_dessert AND buyer_age IN ('1', '2', '3', '4')
    AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
