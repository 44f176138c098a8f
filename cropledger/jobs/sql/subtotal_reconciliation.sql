-- uses: figures
SELECT t.publisher_id, t.release_id, t.dataset, t.row_no, t.col_no, t.label, t.period_year,
       t.amount AS reported, count(f.amount) AS entry_count, coalesce(sum(f.amount), 0) AS computed,
       abs(t.amount - computed) <= 0.01 + 0.001 * abs(t.amount) AS agrees
FROM headed_cells t
LEFT JOIN figures f ON f.publisher_id = t.publisher_id AND f.release_id = t.release_id
    AND f.dataset = t.dataset AND f.col_no = t.col_no
    AND (t.row_role <> 'marker' OR f.marker_row = t.row_no)
WHERE t.is_current AND t.has_layout AND t.period_year IS NOT NULL AND t.amount IS NOT NULL
  AND (t.row_role = 'marker' OR (t.row_role IN ('dropped', 'entry') AND t.label = 'Total'))
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
