-- uses: sheet_rows
FROM (SELECT publisher_id, release_id, dataset, row_no,
             generate_subscripts(cells, 1)::INTEGER AS col_no, unnest(cells) AS cell_text
      FROM sheet_rows WHERE NOT has_layout)
WHERE cell_text <> ''
