-- Releases with a sheet for every layout, and when their last row landed.
SELECT publisher_id, release_id, max(landed_at) AS arrived_at
FROM report_rows r LEFT JOIN sheet_layouts l ON r.dataset = l.dataset
GROUP BY ALL
HAVING count(DISTINCT l.dataset) = (SELECT count(*) FROM sheet_layouts)
