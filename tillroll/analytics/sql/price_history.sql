WITH daily AS (
    SELECT jan_code, sale_date, price
    FROM records
    WHERE sale_date IS NOT NULL AND jan_code <> '' AND price IS NOT NULL
    GROUP BY jan_code, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY jan_code, sale_date ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY jan_code ORDER BY sale_date)
        - row_number() OVER (PARTITION BY jan_code, price ORDER BY sale_date) AS run
    FROM daily
)
SELECT jan_code, min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY jan_code ORDER BY min(sale_date)) AS valid_to,
    price AS unit_price, count(*)::INTEGER AS days_seen
FROM runs
GROUP BY jan_code, price, run
