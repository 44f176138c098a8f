-- uses: facts, report_links
WITH newer AS (
    SELECT * RENAME (amount AS new_amount)
    FROM facts JOIN report_links USING (publisher_id, release_id, dataset)
    WHERE previous_release_id IS NOT NULL
), older AS (
    FROM (SELECT * RENAME (amount AS old_amount, release_id AS previous_release_id) FROM facts)
    JOIN report_links USING (publisher_id, previous_release_id, dataset)
)
SELECT publisher_id, release_id, dataset, section, country, period_year, previous_release_id,
       CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed'
            ELSE 'revised' END AS change_kind,
       old_amount, new_amount
FROM newer FULL JOIN older
    USING (publisher_id, release_id, dataset, section, country, period_year, previous_release_id)
WHERE old_amount IS DISTINCT FROM new_amount
