WITH releases AS (
    SELECT publisher_id, release_id, list(DISTINCT dataset) AS held,
           count(DISTINCT (dataset, file_name)) - count(DISTINCT dataset) AS superseded_sheets,
           count(*) - count(DISTINCT (file_name, row_no)) AS replayed_rows
    FROM report_rows GROUP BY ALL
)
SELECT publisher_id, release_id,
       (SELECT count(*) FROM sheet_layouts WHERE dataset IN held) AS required_present,
       (SELECT coalesce(string_agg(dataset, ',' ORDER BY dataset), '')
        FROM sheet_layouts WHERE dataset NOT IN held) AS missing_datasets,
       list_has_all(held, (SELECT list(dataset) FROM sheet_layouts)) AS is_complete,
       len(held) - (SELECT count(*) FROM sheet_layouts WHERE dataset IN held) AS unclaimed_datasets,
       superseded_sheets, replayed_rows
FROM releases
