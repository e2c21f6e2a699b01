WITH selected AS (
    SELECT report_name, buyer_flag, category, units IS NULL OR amount IS NULL AS is_bad
    FROM text_records JOIN report_slices USING (category)
    WHERE field_count >= 20
        AND CASE report_name WHEN 'sex' THEN buyer_sex = buyer_flag
        WHEN 'age' THEN buyer_age = buyer_flag ELSE true END
    UNION ALL
    SELECT *, NULL FROM report_slices
), counts AS (
    SELECT report_name, buyer_flag, category,
        (SELECT count(*) FROM text_records WHERE field_count < 20) AS short_lines,
        count(is_bad) AS selected_lines, count(*) FILTER (is_bad) AS bad_number_lines
    FROM selected
    GROUP BY report_name, buyer_flag, category
)
SELECT *, short_lines = 0 AND bad_number_lines = 0 AS passes,
    bad_number_lines = 0 AS passes_after_cleaning
FROM counts
