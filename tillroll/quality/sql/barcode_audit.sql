SELECT r.jan_code, count(*) AS row_count,
    count(DISTINCT nullif(r.item_name, '')) AS name_count,
    count(DISTINCT nullif(r.category, '')) AS category_count,
    regexp_full_match(r.jan_code, '[0-9]{8}|[0-9]{13}') AND list_sum(list_transform(
        string_split(reverse(r.jan_code), ''),
        lambda digit, place: TRY_CAST(digit AS INTEGER) * if(place % 2 = 0, 3, 1))) % 10 = 0
        AS check_digit_ok,
    count(c.jan_code) > 0 AS in_catalog,
    count(*) FILTER (nullif(r.category, '') <> nullif(c.category, '')) AS miscategorised_rows
FROM receipt_rows AS r LEFT JOIN product_catalog AS c ON r.jan_code = c.jan_code
WHERE r.jan_code <> ''
GROUP BY r.jan_code
