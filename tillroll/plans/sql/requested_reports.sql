SELECT request_id, item_name,
    CASE report_name WHEN 'month' THEN sale_month WHEN 'hour' THEN sale_hour END AS time_value,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM text_sales JOIN report_requests USING (category)
WHERE report_name IN ('item', 'month', 'hour')
    OR (report_name = 'sex' AND buyer_sex = buyer_flag)
    OR (report_name = 'age' AND buyer_age = buyer_flag)
GROUP BY ALL
