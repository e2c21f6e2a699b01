WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS receipts,
        count(DISTINCT receipt_id) OVER () AS baskets
    FROM basket_items
)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS joint_receipts,
    a.receipts AS receipts_a, b.receipts AS receipts_b, count(*) / a.baskets AS support,
    count(*) * a.baskets / (a.receipts * b.receipts) AS lift
FROM held AS a JOIN held AS b ON a.receipt_id = b.receipt_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.receipts, b.receipts, a.baskets
HAVING count(*) >= 3
