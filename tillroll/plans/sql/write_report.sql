SELECT concat_ws(chr(9), category, item_name, sum(units), sum(amount)) AS line
FROM text_sales
WHERE is_dessert
GROUP BY category, item_name
