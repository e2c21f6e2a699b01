SELECT category, buyer_sex, buyer_age, item_name, sale_month, sale_hour, item_count, line_price
FROM records
WHERE is_dessert AND buyer_sex IN ('1', '2') AND buyer_age IN ('1', '2', '3', '4')
