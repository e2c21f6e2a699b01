WITH sales AS (
    SELECT * FROM records WHERE sale_date IS NOT NULL AND category <> '' AND units IS NOT NULL
), calendar AS (
    SELECT category,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales
    GROUP BY category
), daily AS (
    SELECT category, sale_date, coalesce(sum(units), 0) AS units
    FROM calendar LEFT JOIN sales USING (category, sale_date)
    GROUP BY category, sale_date
), baselines AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 28 THEN sum(units) OVER earlier END AS total,
        sum(units * units) OVER earlier AS squares
    FROM daily
    WINDOW earlier AS (
        PARTITION BY category ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT category, sale_date, units::BIGINT AS total_count, total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd,
    coalesce(28 * units > total
        AND (28 * units - total) * (28 * units - total) > 9 * (28 * squares - total * total),
        false) AS is_spike
FROM baselines
