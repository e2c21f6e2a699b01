SELECT category, date_trunc('month', sale_date)::DATE AS month_start,
    count(*) FILTER (sign = -1) AS removed_rows, count(*) FILTER (sign = 1) AS added_rows,
    sum(sign * units::BIGINT)::BIGINT AS net_count, sum(sign * amount::BIGINT)::BIGINT AS net_price
FROM (
    SELECT -1 AS sign, category, sale_date, units, amount FROM records
    WHERE receipt_id IN (SELECT receipt_id FROM latest_resends)
    UNION ALL
    SELECT 1, category, sale_date, units, amount FROM resent_records WHERE field_count >= 20)
WHERE category <> '' AND units IS NOT NULL AND amount IS NOT NULL
GROUP BY category, month_start
