WITH RECURSIVE codes AS (
    SELECT jan_code, coalesce(sum(amount), 0) AS revenue
    FROM records WHERE jan_code <> '' GROUP BY jan_code
), named AS (
    SELECT DISTINCT jan_code, clean_name FROM records
    WHERE jan_code <> '' AND clean_name NOT IN ('', ' ')
), links AS (
    SELECT DISTINCT a.jan_code AS here, b.jan_code AS there
    FROM named AS a JOIN named AS b USING (clean_name)
), reached(jan_code, here) AS (
    SELECT jan_code, jan_code FROM codes
    UNION
    SELECT jan_code, there FROM reached JOIN links USING (here)
), grouped AS (
    SELECT jan_code, min(here) AS group_code FROM reached GROUP BY jan_code
)
SELECT jan_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
    (sum(revenue) OVER (PARTITION BY group_code))::BIGINT AS group_price
FROM grouped JOIN codes USING (jan_code)
