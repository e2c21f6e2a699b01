WITH monthly AS (
    SELECT category, jan_code, month_start, price::BIGINT AS price,
        sum(sum(amount)) OVER product_month AS revenue
    FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM records)
    WHERE sale_date IS NOT NULL AND category <> '' AND jan_code <> '' AND price > 0 AND amount > 0
    GROUP BY category, jan_code, month_start, price
    WINDOW product_month AS (PARTITION BY category, jan_code, month_start)
    QUALIFY row_number() OVER (product_month ORDER BY count(*) DESC, price) = 1
), matched AS (
    SELECT category, later.month_start, ln(later.price / earlier.price) AS log_change,
        later.revenue / sum(later.revenue) OVER market AS later_share,
        earlier.revenue / sum(earlier.revenue) OVER market AS earlier_share
    FROM monthly AS later JOIN monthly AS earlier USING (category, jan_code)
    WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start
        AND later.price <= 4 * earlier.price AND earlier.price <= 4 * later.price
    WINDOW market AS (PARTITION BY category, later.month_start)
), links AS (
    SELECT category, month_start, count(log_change) AS matched_products,
        sum(log_change * (later_share + earlier_share) / 2) AS link
    FROM (SELECT DISTINCT category, month_start FROM monthly)
    LEFT JOIN matched USING (category, month_start)
    GROUP BY category, month_start
)
SELECT category, month_start, matched_products, exp(link) - 1 AS month_change,
    100 * product(exp(coalesce(link, 0))) OVER (PARTITION BY category ORDER BY month_start)
        AS price_index
FROM links
