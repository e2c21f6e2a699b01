SELECT grouping(category, store_location, buyer_sex, buyer_age)::INTEGER AS rolled_up,
    category, store_location, buyer_sex, buyer_age,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price,
    count(DISTINCT nullif(receipt_id, '')) AS receipt_count
FROM records
WHERE units IS NOT NULL AND amount IS NOT NULL
GROUP BY CUBE (category, store_location, buyer_sex, buyer_age)
HAVING count(*) > 0
