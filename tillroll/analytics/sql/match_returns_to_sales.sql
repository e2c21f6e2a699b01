WITH used AS (
    SELECT row_number() OVER () AS row_id, receipt_id, store_location, jan_code, sold_at,
        units, amount
    FROM records
    WHERE sold_at IS NOT NULL AND receipt_id <> '' AND store_location <> '' AND jan_code <> ''
        AND units IS NOT NULL AND amount IS NOT NULL
)
SELECT r.receipt_id, r.store_location, r.jan_code, r.sold_at AS returned_at,
    r.units AS item_count, r.amount AS line_price, s.receipt_id AS sale_receipt_id, s.sold_at
FROM used AS r
LEFT JOIN used AS s ON s.store_location = r.store_location AND s.jan_code = r.jan_code
    AND s.units = -r.units::BIGINT AND s.amount = -r.amount::BIGINT
    AND s.sold_at BETWEEN r.sold_at - INTERVAL 14 DAY AND r.sold_at
WHERE r.units < 0
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY s.sold_at DESC, s.receipt_id DESC) = 1
