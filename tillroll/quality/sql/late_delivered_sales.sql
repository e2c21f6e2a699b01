WITH months AS (
    SELECT file_name, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS line_count,
        coalesce(sum(amount), 0)::BIGINT AS total_price
    FROM text_records
    WHERE field_count >= 20 AND sale_date IS NOT NULL
    GROUP BY file_name, month_start
), main_months AS (
    SELECT file_name, month_start AS file_month
    FROM months
    QUALIFY 2 * line_count > sum(line_count) OVER (PARTITION BY file_name)
)
SELECT file_name, month_start, date_diff('month', month_start, file_month)::INTEGER AS months_late,
    line_count, total_price
FROM months JOIN main_months USING (file_name)
WHERE month_start < file_month
