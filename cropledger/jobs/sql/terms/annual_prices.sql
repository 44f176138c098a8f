-- The last positive number in an indicator's year rows.
-- uses: indicator_cells
SELECT publisher_id, release_id, indicator_name, calendar_year,
       last(amount ORDER BY col_no, row_no) AS annual_cents
FROM indicator_cells WHERE row_role = 'year' AND amount > 0
GROUP BY ALL
