WITH flagged AS (
    SELECT *, buyer_sex IN ('1', '2') AS has_sex, buyer_age IN ('1', '2', '3', '4') AS has_age
    FROM text_sales
    WHERE is_dessert
)
SELECT category, item_name,
    count(*) FILTER (NOT (has_sex AND has_age)) AS unflagged_lines,
    sum(amount)::BIGINT AS total_price,
    sum(if(has_sex, 0, amount))::BIGINT AS no_sex_price,
    sum(if(has_age, 0, amount))::BIGINT AS no_age_price,
    sum(if(has_sex AND has_age, amount, 0))::BIGINT AS fully_flagged_price
FROM flagged
GROUP BY category, item_name
HAVING unflagged_lines > 0
