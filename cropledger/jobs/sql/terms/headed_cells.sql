-- For every row below a header, its cell in each value column that has a header.
-- uses: any_sheet_rows
SELECT publisher_id, release_id, dataset, file_name, is_current, has_layout, known_at,
       row_no, row_role, label, section, marker_row, block_year, cells[1] AS first_cell,
       col_no::INTEGER AS col_no, header_text, period_year,
       cells[col_no] AS cell_text, numbers[col_no] AS amount
FROM any_sheet_rows
JOIN (SELECT publisher_id, release_id, dataset, file_name, unnest(cells) AS header_text,
             unnest(years) AS period_year, generate_subscripts(cells, 1) AS col_no
      FROM stored_rows WHERE row_no = 4) USING (publisher_id, release_id, dataset, file_name)
WHERE row_no > 4 AND col_no >= 2 AND header_text IS NOT NULL
