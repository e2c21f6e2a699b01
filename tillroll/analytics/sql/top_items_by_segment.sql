SELECT buyer_sex, buyer_age, category,
    (row_number() OVER (PARTITION BY buyer_sex, buyer_age, category
        ORDER BY sum(amount) DESC, item_name))::INTEGER AS item_rank,
    item_name, sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM records
WHERE is_dessert AND buyer_sex IN ('1', '2') AND buyer_age IN ('1', '2', '3', '4')
    AND item_name <> '' AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY buyer_sex, buyer_age, category, item_name
QUALIFY item_rank <= 10
