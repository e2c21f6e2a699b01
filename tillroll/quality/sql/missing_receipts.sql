WITH numbers AS (
    SELECT receipt_id::BIGINT AS number, bool_or(field_count >= 20) AS present,
        min(sold_at) FILTER (field_count >= 20) AS earliest,
        max(sold_at) FILTER (field_count >= 20) AS latest
    FROM text_records
    WHERE regexp_full_match(receipt_id, '[0-9]{12}')
    GROUP BY receipt_id),
runs AS (
    SELECT lag(number) OVER in_order + 1 AS first_missing, number - 1 AS last_missing,
        lag(latest) OVER in_order AS sold_before, earliest AS sold_after
    FROM numbers
    WHERE present
    WINDOW in_order AS (ORDER BY number))
SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
    (SELECT count(*) FROM numbers WHERE number BETWEEN first_missing AND last_missing)
        AS damaged_count,
    sold_before, sold_after
FROM runs
WHERE first_missing <= last_missing
