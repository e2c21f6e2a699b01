WITH RECURSIVE held(item_names, receipt_id, baskets) AS (
    SELECT DISTINCT []::VARCHAR[], receipt_id, count(DISTINCT receipt_id) OVER () FROM basket_items
    UNION ALL
    SELECT list_append(item_names, item_name), receipt_id, baskets
    FROM held JOIN basket_items USING (receipt_id)
    WHERE item_name > coalesce(item_names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY item_names, item_name) >= greatest(3, baskets / 1000)
)
SELECT item_names, len(item_names)::INTEGER AS set_size, count(*) AS receipt_count,
    count(*) / baskets AS support
FROM held
WHERE len(item_names) > 0
GROUP BY item_names, baskets
