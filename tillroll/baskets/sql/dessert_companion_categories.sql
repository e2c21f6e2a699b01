WITH used AS (
    SELECT * FROM records WHERE receipt_id <> '' AND category <> ''
), items AS (
    SELECT *, count(*) OVER (PARTITION BY category, item_name) AS item_receipts
    FROM (
        SELECT DISTINCT receipt_id, category, item_name FROM used
        WHERE is_dessert AND item_name <> '')
), companions AS (
    SELECT *, count(*) OVER (PARTITION BY companion) AS companion_receipts
    FROM (SELECT DISTINCT receipt_id, category AS companion FROM used)
)
SELECT category, item_name, companion, count(*) AS joint_receipts,
    count(*) / item_receipts AS confidence,
    count(*) / item_receipts / companion_receipts * (SELECT count(DISTINCT receipt_id) FROM used)
        AS lift
FROM items JOIN companions USING (receipt_id)
WHERE companion <> category
GROUP BY category, item_name, companion, item_receipts, companion_receipts
