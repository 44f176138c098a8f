-- Figures of all sheets, superseded ones too.
-- uses: headed_cells
SELECT *, label AS country FROM headed_cells
WHERE has_layout AND row_role = 'entry' AND period_year IS NOT NULL
