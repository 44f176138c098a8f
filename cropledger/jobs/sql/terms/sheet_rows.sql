-- Rows of the current sheets.
-- uses: any_sheet_rows
SELECT * FROM any_sheet_rows WHERE is_current
