SELECT file_name, line_no, store_location, receipt_id, sold_at, weekday, is_holiday, buyer_sex,
    buyer_age, clean_name AS item_name, jan_code, price AS unit_price, units AS item_count,
    amount AS line_price, maker, category_code, category
FROM text_sales
WHERE sold_at IS NOT NULL
