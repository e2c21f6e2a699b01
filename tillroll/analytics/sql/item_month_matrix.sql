SELECT category, item_name,
    sum(if(sale_month IN ('1', '01'), units, 0))::BIGINT AS units_01,
    sum(if(sale_month IN ('2', '02'), units, 0))::BIGINT AS units_02,
    sum(if(sale_month IN ('3', '03'), units, 0))::BIGINT AS units_03,
    sum(if(sale_month IN ('4', '04'), units, 0))::BIGINT AS units_04,
    sum(if(sale_month IN ('5', '05'), units, 0))::BIGINT AS units_05,
    sum(if(sale_month IN ('6', '06'), units, 0))::BIGINT AS units_06,
    sum(if(sale_month IN ('7', '07'), units, 0))::BIGINT AS units_07,
    sum(if(sale_month IN ('8', '08'), units, 0))::BIGINT AS units_08,
    sum(if(sale_month IN ('9', '09'), units, 0))::BIGINT AS units_09,
    sum(if(sale_month = '10', units, 0))::BIGINT AS units_10,
    sum(if(sale_month = '11', units, 0))::BIGINT AS units_11,
    sum(if(sale_month = '12', units, 0))::BIGINT AS units_12,
    sum(if(regexp_full_match(sale_month, '0?[1-9]|1[0-2]'), 0, units))::BIGINT AS units_other,
    sum(units)::BIGINT AS total_count
FROM records
WHERE is_dessert AND units IS NOT NULL
GROUP BY category, item_name
