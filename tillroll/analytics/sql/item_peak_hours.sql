WITH bands AS (
    SELECT category, item_name, units,
        unnest([sale_hour::INT + 24, sale_hour::INT + 23, sale_hour::INT + 22]) % 24 AS peak_start
    FROM records
    WHERE is_dessert AND item_name <> '' AND units > 0
        AND regexp_full_match(sale_hour, '[01]?[0-9]|2[0-3]')
)
SELECT category, item_name,
    (sum(sum(units)) OVER (PARTITION BY category, item_name) // 3)::BIGINT AS total_count,
    peak_start, sum(units)::BIGINT AS peak_count, peak_count / total_count AS peak_share
FROM bands
GROUP BY category, item_name, peak_start
QUALIFY row_number() OVER (
    PARTITION BY category, item_name ORDER BY sum(units) DESC, peak_start) = 1
