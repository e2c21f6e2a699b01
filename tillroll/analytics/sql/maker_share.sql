WITH makers AS (
    SELECT category, date_trunc('quarter', sale_date)::DATE AS quarter_start,
        nullif(maker, '') AS maker, sum(amount)::BIGINT AS total_price
    FROM records
    WHERE sale_date IS NOT NULL AND category <> '' AND amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT category, quarter_start, m.maker, m.total_price,
    CASE WHEN sum(rival.total_price) > 0
        THEN m.total_price / sum(rival.total_price) END AS revenue_share,
    CASE WHEN m.maker IS NOT NULL
        THEN 1 + count(rival.maker) FILTER (rival.total_price > m.total_price)
    END::INTEGER AS maker_rank
FROM makers AS m JOIN makers AS rival USING (category, quarter_start)
GROUP BY category, quarter_start, m.maker, m.total_price
