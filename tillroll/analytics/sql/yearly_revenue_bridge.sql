WITH yearly AS (
    SELECT category, jan_code, year(sale_date)::INTEGER AS sale_year,
        sum(units) AS units, sum(amount) AS revenue
    FROM records
    WHERE sale_date IS NOT NULL AND category <> '' AND jan_code <> ''
        AND units > 0 AND amount IS NOT NULL
    GROUP BY category, jan_code, year(sale_date)
)
SELECT category, sale_year, sum(earlier.revenue)::BIGINT AS previous_price,
    sum(if(earlier.units IS NULL, later.revenue, 0))::BIGINT AS launched,
    sum(if(later.units IS NULL, earlier.revenue, 0))::BIGINT AS discontinued,
    coalesce(sum((later.units - earlier.units) * earlier.revenue / earlier.units), 0)
        AS volume_effect,
    coalesce(sum(
        (later.revenue * earlier.units - later.units * earlier.revenue) / earlier.units
    ), 0) AS price_effect,
    sum(later.revenue)::BIGINT AS total_price
FROM yearly AS later
FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM yearly) AS earlier
    USING (category, jan_code, sale_year)
GROUP BY category, sale_year
HAVING count(earlier.units) > 0 AND count(later.units) > 0
