WITH well_formed AS (
    SELECT list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM receipt_text
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
), sales AS (
    SELECT fields[20] AS category, fields[13] AS item_name,
        list_transform(fields[16:17], lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9０-９]+')
            THEN TRY_CAST(translate(f, '０１２３４５６７８９', '0123456789') AS INT) END) AS numbers
    FROM well_formed
)
SELECT category, item_name,
    sum(numbers[1])::BIGINT AS total_count, sum(numbers[2])::BIGINT AS total_price
FROM sales
WHERE category IN (SELECT category FROM report_slices) AND list_count(numbers) = 2
GROUP BY ALL
