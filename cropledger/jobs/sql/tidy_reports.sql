-- uses: figures
SELECT publisher_id, release_id, dataset, file_name, row_no, col_no, section, country,
       header_text, period_year, cell_text, amount
FROM figures
