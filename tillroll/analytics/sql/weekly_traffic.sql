WITH receipts AS (
    SELECT store_location, min(sold_at) AS sold_at, isodow(min(sold_at))::INTEGER AS weekday,
        coalesce(sum(amount), 0) AS spend
    FROM records
    WHERE store_location <> '' AND receipt_id <> '' AND sold_at IS NOT NULL
    GROUP BY store_location, receipt_id
), open_days AS (
    SELECT store_location, weekday, count(DISTINCT sold_at::DATE) AS days
    FROM receipts
    GROUP BY store_location, weekday
)
SELECT store_location, weekday, hour(sold_at)::INTEGER AS sale_hour, count(*) AS receipt_count,
    count(*) / days AS receipts_per_day, avg(spend) AS mean_spend
FROM receipts JOIN open_days USING (store_location, weekday)
GROUP BY store_location, weekday, sale_hour, days
