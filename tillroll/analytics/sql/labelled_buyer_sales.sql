SELECT category, buyer_sex, buyer_age,
    CASE buyer_sex WHEN '1' THEN '男性' ELSE '女性' END AS sex_label,
    CASE buyer_age WHEN '1' THEN '1子供' WHEN '2' THEN '2若者' WHEN '3' THEN '3大人'
        WHEN '4' THEN '4実年' ELSE buyer_age END AS age_label,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM records
WHERE is_dessert AND buyer_sex IN ('1', '2') AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
