SELECT report_name, category, item_name,
    CASE report_name WHEN 'month' THEN s.sale_month END AS sale_month,
    CASE report_name WHEN 'hour' THEN s.sale_hour END AS sale_hour,
    CASE report_name WHEN 'sex' THEN buyer_flag END AS buyer_sex,
    CASE report_name WHEN 'age' THEN buyer_flag END AS buyer_age,
    sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
FROM text_sales AS s JOIN report_slices USING (category)
WHERE CASE report_name WHEN 'sex' THEN buyer_sex = buyer_flag
        WHEN 'age' THEN buyer_age = buyer_flag ELSE true END
GROUP BY 1, 2, 3, 4, 5, 6, 7
