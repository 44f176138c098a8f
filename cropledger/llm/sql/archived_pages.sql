-- What reading the archives back must find, with the digest in hexadecimal instead of base 32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
