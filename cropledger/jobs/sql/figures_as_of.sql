-- uses: any_figures
WITH current_then AS (
    SELECT as_of, publisher_id, release_id, dataset, max(file_name) AS file_name
    FROM any_sheet_rows
    JOIN (VALUES (DATE '2007-01-01'), (DATE '2010-01-01'), (DATE '2013-01-01')) dates(as_of)
        ON known_at < as_of
    GROUP BY ALL
)
SELECT as_of, publisher_id, dataset, coalesce(section, '') AS section, country, period_year,
       last(amount ORDER BY release_id, col_no, row_no) AS amount, max(release_id) AS release_id
FROM any_figures JOIN current_then USING (publisher_id, release_id, dataset, file_name)
WHERE country <> '' AND amount IS NOT NULL
GROUP BY ALL
