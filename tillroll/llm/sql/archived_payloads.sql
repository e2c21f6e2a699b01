WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        row_number() OVER equal_pages AS copy, first_value(page_id) OVER equal_pages AS original
    FROM pages
    WINDOW equal_pages AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INTEGER + 1]
            FOR n IN range(32)], '') AS payload_digest,
    CASE copy WHEN 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN copy > 1 THEN original END AS refers_to
FROM payloads
