SELECT file_name, byte_offset, field_count,
    store_location, receipt_id, sale_year, sale_month, sale_day, weekday, is_holiday, sale_hour,
    sale_minute, sale_second, buyer_sex, buyer_age, item_name, jan_code, unit_price, item_count,
    line_price, maker, category_code, category
FROM text_records
WHERE field_count >= 20
