SELECT file_name, line_no, jan_code,
    coalesce(nullif(r.item_name, ''), c.item_name, '') AS item_name,
    item_count, line_price,
    coalesce(nullif(r.maker, ''), c.maker, '') AS maker,
    coalesce(nullif(r.category_code, ''), c.category_code, '') AS category_code,
    c.category
FROM text_records AS r JOIN product_catalog AS c USING (jan_code)
WHERE field_count BETWEEN 17 AND 19 AND c.category <> ''
