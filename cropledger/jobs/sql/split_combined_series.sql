-- uses: pooled_shares
WITH estimates AS (
    SELECT publisher_id, release_id, dataset, row_no, col_no, unnest([1, 2]) AS side,
           unnest([first_country, second_country]) AS country, period_year AS calendar_year,
           unnest([amount * share, amount * (1 - share)]) AS estimate
    FROM (SELECT * RENAME (country AS combined_name) FROM figures)
    JOIN combined_series USING (combined_name)
    LEFT JOIN pooled_shares USING (publisher_id, release_id, dataset, combined_name)
    WHERE dataset IN ('imports', 're_exports')
)
SELECT *, estimate IS NOT NULL AND EXISTS (
              FROM figures f
              WHERE f.publisher_id = e.publisher_id AND f.release_id = e.release_id
                AND f.dataset = e.dataset AND f.country = e.country
                AND f.period_year = e.calendar_year AND f.amount IS NULL) AS fills_gap
FROM estimates e
