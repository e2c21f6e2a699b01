WITH placed AS (
    SELECT * FROM records WHERE store_location <> '' AND receipt_id <> ''
), locations AS (
    SELECT store_location, count(DISTINCT receipt_id) AS location_receipts FROM placed GROUP BY ALL
)
SELECT store_location, category, item_name, location_receipts,
    count(DISTINCT receipt_id) AS item_receipts, sum(units)::BIGINT AS total_count,
    1000 * sum(units) / location_receipts AS purchase_index
FROM placed JOIN locations USING (store_location)
WHERE is_dessert AND item_name <> '' AND units IS NOT NULL
GROUP BY store_location, category, item_name, location_receipts
