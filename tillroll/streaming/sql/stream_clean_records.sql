SELECT message_id, coalesce(field_count >= 20, false) AS accepted, field_count,
    CASE WHEN field_count >= 20 THEN clean_line ELSE raw_line END AS out_line
FROM feed_records
