-- uses: figures, indicator_cells
SELECT publisher_id, release_id, dataset, row_no, col_no, label, cell_text,
       CASE WHEN regexp_full_match(cell_text, '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
            WHEN NOT regexp_matches(cell_text, '[0-9]') THEN 'placeholder'
            ELSE 'malformed' END AS reason
FROM (FROM figures UNION ALL BY NAME FROM indicator_cells)
WHERE cell_text IS NOT NULL AND amount IS NULL
