-- An entry's cell in a year column of a current sheet.
-- uses: any_figures
SELECT * FROM any_figures WHERE is_current
