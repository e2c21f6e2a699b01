WITH sales AS (
    SELECT * FROM records WHERE sale_date IS NOT NULL AND jan_code <> '' AND units > 0
), gaps AS (
    SELECT jan_code, sale_date AS last_sold,
        lead(sale_date) OVER (PARTITION BY jan_code ORDER BY sale_date) AS next_sold,
        (next_sold - last_sold - 1)::INTEGER AS gap_days
    FROM (SELECT DISTINCT jan_code, sale_date FROM sales)
)
SELECT jan_code, last_sold, next_sold, gap_days, count(DISTINCT sale_date)::INTEGER AS prior_days,
    sum(units) * gap_days / 28 AS lost_units
FROM gaps JOIN sales USING (jan_code)
WHERE gap_days >= 7 AND sale_date BETWEEN last_sold - 27 AND last_sold
GROUP BY jan_code, last_sold, next_sold, gap_days
HAVING prior_days >= 5
