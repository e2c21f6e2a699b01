SELECT *, NULL::BIGINT AS resend_id
FROM receipt_rows ANTI JOIN latest_resends USING (receipt_id)
UNION ALL
SELECT
    store_location, r.receipt_id, sale_year, sale_month, sale_day, weekday, is_holiday, sale_hour,
    sale_minute, sale_second, buyer_sex, buyer_age, item_name, jan_code, unit_price, item_count,
    line_price, maker, category_code, category, resend_id
FROM resent_records JOIN latest_resends AS r USING (resend_id)
WHERE field_count >= 20
