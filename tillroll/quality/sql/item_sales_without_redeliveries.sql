WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY raw_line, file_name) AS copy_in_file
    FROM text_sales
    WHERE is_dessert
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY raw_line, copy_in_file) > 1 AS is_surplus
    FROM numbered
)
SELECT category, item_name, sum(if(is_surplus, 0, units))::BIGINT AS total_count,
    sum(if(is_surplus, 0, amount))::BIGINT AS total_price,
    count(*) FILTER (is_surplus) AS surplus_lines,
    sum(if(is_surplus, amount, 0))::BIGINT AS surplus_price
FROM judged
GROUP BY category, item_name
