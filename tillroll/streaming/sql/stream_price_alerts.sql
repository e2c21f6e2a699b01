SELECT message_id, f.jan_code, price AS unit_price, list_price,
    CASE WHEN c.jan_code IS NULL THEN 'unlisted'
        WHEN price IS NULL THEN 'bad_price'
        WHEN list_price > 0 AND price < 0.75 * list_price THEN 'too_low'
        WHEN list_price > 0 AND price > 1.25 * list_price THEN 'too_high'
    END AS alert
FROM feed_records AS f LEFT JOIN product_catalog AS c ON f.jan_code = c.jan_code
WHERE field_count >= 20 AND alert IS NOT NULL
