-- uses: sheet_rows, report_links
WITH texts AS (
    SELECT publisher_id, release_id, dataset, row_no, generate_subscripts(cells, 1) AS col_no,
           unnest(cells) AS text
    FROM sheet_rows
), differences AS (
    SELECT publisher_id, release_id, dataset, count(*) AS cells
    FROM texts newer
    FULL JOIN (FROM (SELECT * RENAME (release_id AS previous_release_id) FROM texts)
               JOIN report_links USING (publisher_id, previous_release_id, dataset)) older
        USING (publisher_id, release_id, dataset, row_no, col_no)
    WHERE newer.text IS DISTINCT FROM older.text
    GROUP BY ALL
)
SELECT publisher_id, release_id, dataset, previous_release_id,
       if(previous_release_id IS NULL, NULL, coalesce(cells, 0)) AS changed_cells,
       CASE WHEN previous_release_id IS NULL THEN 'new' WHEN cells IS NULL THEN 'unchanged'
            ELSE 'changed' END AS status
FROM report_links LEFT JOIN differences USING (publisher_id, release_id, dataset)
