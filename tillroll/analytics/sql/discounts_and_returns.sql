WITH priced AS (
    SELECT *, price::BIGINT * units AS gross FROM records
    WHERE price IS NOT NULL AND units IS NOT NULL AND amount IS NOT NULL
)
SELECT category, item_name,
    sum(if(units >= 0, gross, 0))::DECIMAL(38, 0) AS gross_price,
    sum(if(units >= 0, greatest(gross - amount, 0), 0))::DECIMAL(38, 0) AS markdown,
    sum(if(units >= 0, greatest(amount - gross, 0), 0))::DECIMAL(38, 0) AS surcharge,
    (-sum(if(units < 0, units, 0)))::BIGINT AS returned_count,
    (-sum(if(units < 0, amount, 0)))::BIGINT AS refunded_price,
    sum(amount)::BIGINT AS total_price
FROM priced
GROUP BY category, item_name
