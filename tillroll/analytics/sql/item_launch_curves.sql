WITH sales AS (
    SELECT * FROM records WHERE sale_date IS NOT NULL AND jan_code <> '' AND units > 0
), launches AS (
    SELECT jan_code, min(sale_date) AS launch_date
    FROM sales
    GROUP BY jan_code
    HAVING launch_date >= (SELECT min(sale_date) + 28 FROM sales)
), weekly AS (
    SELECT jan_code, week_no, launch_date,
        sum(if((sale_date - launch_date) // 7 + 1 = week_no, units, 0))::BIGINT AS total_count
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS week_no FROM launches)
    JOIN sales USING (jan_code)
    WHERE launch_date + 7 * week_no - 1 <= (SELECT max(sale_date) FROM sales)
    GROUP BY jan_code, week_no, launch_date
)
SELECT *, (sum(total_count) OVER so_far)::BIGINT AS cumulative_count,
    total_count / first_value(total_count) OVER so_far AS first_week_ratio
FROM weekly
WINDOW so_far AS (PARTITION BY jan_code ORDER BY week_no)
