WITH monthly AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS month_start,
        sum(amount)::BIGINT AS total_price
    FROM records
    WHERE sale_date IS NOT NULL AND category <> '' AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    (sum(this.total_price) OVER (PARTITION BY this.category, year(this.month_start)
        ORDER BY this.month_start))::BIGINT AS year_to_date,
    (this.total_price - m.total_price) / m.total_price AS month_growth,
    (this.total_price - y.total_price) / y.total_price AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS m ON m.category = this.category AND m.total_price > 0
    AND m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly AS y ON y.category = this.category AND y.total_price > 0
    AND y.month_start = this.month_start - INTERVAL 1 YEAR
