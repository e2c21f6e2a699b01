SELECT item_name, clean_name, count(*) AS row_count,
    count(*) OVER (PARTITION BY clean_name) AS spellings
FROM records
WHERE item_name IS NOT NULL
GROUP BY item_name, clean_name
