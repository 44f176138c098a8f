-- Each indicator's cell in the year rows and month rows.
-- uses: headed_cells
SELECT *, block_year AS calendar_year,
       lower(replace(replace(header_text, chr(10), ''), ' ', '_')) AS indicator_name
FROM headed_cells WHERE is_current AND row_role IN ('year', 'month')
