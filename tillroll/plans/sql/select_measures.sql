SELECT item_name, sale_month, sale_hour, units AS item_count, amount AS line_price
FROM records
