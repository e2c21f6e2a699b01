SELECT *
FROM receipt_rows
WHERE category IN (SELECT category FROM report_slices) AND buyer_age IN ('1', '2', '3', '4')
