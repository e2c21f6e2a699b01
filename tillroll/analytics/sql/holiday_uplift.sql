WITH calendar AS (
    SELECT sale_date,
        count(*) FILTER (is_holiday = '1') > count(*) FILTER (is_holiday = '0') AS holiday
    FROM records
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date
), means AS (
    SELECT store_location, category,
        sum(if(holiday, amount, 0))
            / (SELECT nullif(count(*), 0) FROM calendar WHERE holiday) AS holiday_mean,
        sum(if(holiday, 0, amount))
            / (SELECT nullif(count(*), 0) FROM calendar WHERE NOT holiday) AS workday_mean
    FROM records JOIN calendar USING (sale_date)
    WHERE store_location <> '' AND category <> '' AND amount IS NOT NULL
    GROUP BY store_location, category
)
SELECT *, CASE WHEN workday_mean > 0 THEN holiday_mean / workday_mean END AS uplift
FROM means
