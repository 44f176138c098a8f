-- Rows of all sheets, superseded ones too, with their role, section and year block.
-- uses: stored_rows
WITH placed AS (
    SELECT r.*, l.markers, l.drop_labels, l.dataset IS NOT NULL AS has_layout,
           file_name = max(file_name) OVER (PARTITION BY publisher_id, release_id, r.dataset)
               AS is_current,
           coalesce(l.last_row, max(row_no) OVER sheet - 1) AS body_end,
           max(landed_at) OVER sheet AS known_at
    FROM stored_rows r LEFT JOIN sheet_layouts l ON r.dataset = l.dataset
    WINDOW sheet AS (PARTITION BY publisher_id, release_id, r.dataset, file_name)
), roles AS (
    SELECT *, CASE
        WHEN len(list_filter(cells, lambda c: c IS NOT NULL)) = 0 THEN 'blank'
        WHEN row_no < 4 THEN 'preamble'
        WHEN row_no = 4 THEN 'header'
        WHEN row_no > body_end THEN 'footer'
        WHEN dataset = 'indicator_prices' AND years[1] IS NOT NULL THEN 'year'
        WHEN dataset = 'indicator_prices' THEN 'month'
        WHEN label IS NOT NULL AND list_contains(markers, label) THEN 'marker'
        WHEN label IS NOT NULL AND list_contains(drop_labels, label) THEN 'dropped'
        ELSE 'entry' END AS row_role
    FROM placed
)
SELECT *,
       arg_max(label, row_no) FILTER (row_role = 'marker') OVER above AS section,
       max(row_no) FILTER (row_role = 'marker') OVER above AS marker_row,
       arg_max(years[1], row_no) FILTER (row_role = 'year') OVER above AS block_year
FROM roles
WINDOW above AS (PARTITION BY publisher_id, release_id, dataset, file_name ORDER BY row_no)
