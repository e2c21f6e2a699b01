SELECT receipt_id, min(sold_at) AS sold_at,
    CASE WHEN count(DISTINCT nullif(store_location, '')) = 1 THEN max(store_location) END
        AS store_location,
    CASE WHEN count(DISTINCT nullif(buyer_sex, '')) = 1 THEN max(buyer_sex) END
        AS buyer_sex,
    CASE WHEN count(DISTINCT nullif(buyer_age, '')) = 1 THEN max(buyer_age) END
        AS buyer_age,
    count(*) AS row_count,
    coalesce(sum(units) FILTER (amount IS NOT NULL), 0)::BIGINT AS total_count,
    coalesce(sum(amount) FILTER (units IS NOT NULL), 0)::BIGINT AS total_price,
    list_sort(list_distinct(list(nullif(item_name, '')))) AS item_names
FROM records
WHERE receipt_id <> ''
GROUP BY receipt_id
