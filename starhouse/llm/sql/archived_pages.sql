WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits
    FROM (SELECT page_id, html FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           range(1, 160, 5),
           lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
       ), '') AS payload_digest,
       if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER copies = 1, NULL, first_value(page_id) OVER copies) AS refers_to
FROM captures
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
