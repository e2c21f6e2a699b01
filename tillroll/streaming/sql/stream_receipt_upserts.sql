SELECT r.receipt_id, r.resend_id, sent_at, version_count,
    count(l.resend_id) = 0 AS voided, count(l.resend_id) AS line_count,
    coalesce(sum(units) FILTER (amount IS NOT NULL), 0)::BIGINT AS total_count,
    coalesce(sum(amount) FILTER (units IS NOT NULL), 0)::BIGINT AS total_price
FROM latest_resends AS r
LEFT JOIN resent_records AS l ON l.resend_id = r.resend_id AND field_count >= 20
GROUP BY r.receipt_id, r.resend_id, sent_at, version_count
