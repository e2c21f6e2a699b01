SELECT receipt_id, count(*) AS row_count,
    list_filter([
        if(count(DISTINCT nullif(store_location, '')) > 1, 'store_location', NULL),
        if(count(DISTINCT sold_at) > 1, 'sold_at', NULL),
        if(count(DISTINCT nullif(buyer_sex, '')) > 1, 'buyer_sex', NULL),
        if(count(DISTINCT nullif(buyer_age, '')) > 1, 'buyer_age', NULL),
        if(bool_or(weekday <> '' AND weekday <> isodow(sale_date)::VARCHAR), 'weekday', NULL)
    ], lambda finding: finding IS NOT NULL) AS conflicts
FROM records
WHERE receipt_id <> ''
GROUP BY receipt_id
HAVING len(conflicts) > 0
