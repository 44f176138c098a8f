-- uses: sheet_rows
SELECT publisher_id, release_id, dataset, row_no, row_role, label,
       if(row_role IN ('marker', 'dropped', 'entry'), section, NULL) AS section
FROM sheet_rows
