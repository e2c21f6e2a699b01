WITH daily AS (
    SELECT jan_code, sale_date, price, coalesce(sum(sum(units)) OVER one_day, 0) AS day_units
    FROM records
    WHERE sale_date IS NOT NULL AND jan_code <> '' AND price IS NOT NULL
    GROUP BY jan_code, sale_date, price
    WINDOW one_day AS (PARTITION BY jan_code, sale_date)
    QUALIFY row_number() OVER (one_day ORDER BY count(*) DESC, price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY jan_code ORDER BY sale_date)
        - row_number() OVER (PARTITION BY jan_code, price ORDER BY sale_date) AS run
    FROM daily
), periods AS (
    SELECT jan_code, price, count(*) AS days_seen, min(sale_date) AS first_day,
        lead(min(sale_date)) OVER (PARTITION BY jan_code ORDER BY min(sale_date)) AS end_day,
        sum(day_units) / (end_day - first_day) AS rate
    FROM runs
    GROUP BY jan_code, price, run
)
SELECT offer.jan_code, offer.first_day AS offer_start,
    (offer.end_day - offer.first_day)::INTEGER AS offer_days,
    regular.price AS regular_price, offer.price AS offer_price,
    regular.rate AS regular_daily_count, offer.rate AS offer_daily_count,
    if(regular.rate > 0, offer.rate / regular.rate, NULL) AS uplift
FROM periods AS offer
JOIN periods AS regular ON regular.jan_code = offer.jan_code AND regular.end_day = offer.first_day
JOIN periods AS later ON later.jan_code = offer.jan_code AND later.first_day = offer.end_day
WHERE offer.price > 0 AND offer.price <= 0.95 * regular.price AND later.price > offer.price
    AND offer.end_day - offer.first_day <= 28 AND offer.days_seen >= 3 AND regular.days_seen >= 3
