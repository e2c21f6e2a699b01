WITH sales AS (
    SELECT * FROM records
    WHERE is_dessert AND buyer_sex IN ('1', '2') AND buyer_age IN ('1', '2', '3', '4')
        AND item_name <> '' AND units > 0
), grid AS (
    SELECT *, unnest(['1', '2', '3', '4']) AS buyer_age
    FROM (SELECT DISTINCT category, item_name, unnest(['1', '2']) AS buyer_sex FROM sales)
), cells AS (
    SELECT category, item_name, buyer_sex, buyer_age, coalesce(sum(units), 0)::BIGINT AS total_count
    FROM grid LEFT JOIN sales USING (category, item_name, buyer_sex, buyer_age)
    GROUP BY ALL
)
SELECT *,
    total_count / sum(total_count) OVER (PARTITION BY category, item_name) AS item_share,
    sum(total_count) OVER (PARTITION BY category, buyer_sex, buyer_age)
        / sum(total_count) OVER (PARTITION BY category) AS category_share,
    item_share / nullif(category_share, 0) AS preference_index
FROM cells
