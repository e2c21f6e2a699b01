SELECT 'item_count' AS field_name, item_count AS raw_value, units AS parsed_value,
    count(*) AS row_count
FROM records
GROUP BY item_count, units
UNION ALL
SELECT 'line_price', line_price, amount, count(*)
FROM records
GROUP BY line_price, amount
