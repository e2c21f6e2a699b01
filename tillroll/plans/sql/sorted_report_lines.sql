WITH totals AS (
    SELECT report_name, buyer_flag, category, coalesce(item_name, '') AS name,
        coalesce(CASE report_name WHEN 'month' THEN sale_month WHEN 'hour' THEN sale_hour END, '')
            AS time_value,
        sum(units)::BIGINT AS total_count, sum(amount)::BIGINT AS total_price
    FROM records JOIN report_slices USING (category)
    WHERE units IS NOT NULL AND amount IS NOT NULL
        AND CASE report_name WHEN 'sex' THEN buyer_sex = buyer_flag
        WHEN 'age' THEN buyer_age = buyer_flag ELSE true END
    GROUP BY ALL
)
SELECT report_name, buyer_flag, category,
    row_number() OVER (
        PARTITION BY report_name, buyer_flag, category ORDER BY name, time_value) AS line_no,
    CASE report_name
        WHEN 'month' THEN concat_ws(chr(9), name, total_count, total_price, time_value)
        WHEN 'hour' THEN concat_ws(chr(9), name, time_value, total_count, total_price)
        ELSE concat_ws(chr(9), name, total_count, total_price)
    END AS report_line
FROM totals
