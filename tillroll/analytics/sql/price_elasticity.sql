WITH weekly AS (
    SELECT category, jan_code, ln(sum(units)) AS y, ln(min(price)) AS x
    FROM records
    WHERE sale_date IS NOT NULL AND category <> '' AND jan_code <> '' AND price > 0 AND units > 0
    GROUP BY category, jan_code, date_trunc('week', sale_date)
), centred AS (
    SELECT category, jan_code, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM weekly
    WINDOW product AS (PARTITION BY category, jan_code)
    QUALIFY count(DISTINCT x) OVER product > 1
)
SELECT category, count(DISTINCT jan_code) AS product_count, count(*) AS observations,
    if(abs(sum(dx * dy) / sum(dx * dx)) <= 1e-9, 0, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred
GROUP BY category
