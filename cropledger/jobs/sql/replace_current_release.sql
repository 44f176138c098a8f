-- uses: exports_calyear, complete_releases
FROM exports_calyear
SEMI JOIN (SELECT publisher_id, max(release_id) AS release_id FROM complete_releases GROUP BY ALL)
    USING (publisher_id, release_id)
