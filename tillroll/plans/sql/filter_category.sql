SELECT *
FROM receipt_rows
WHERE category IN (SELECT category FROM report_slices)
