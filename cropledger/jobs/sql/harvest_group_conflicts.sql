-- uses: sheet_rows
WITH placed AS (
    SELECT DISTINCT publisher_id, release_id, dataset, label AS country,
                    coalesce(section, '') AS section
    FROM sheet_rows WHERE has_layout AND row_role = 'entry' AND label <> '' AND list_count(numbers[2:]) > 0
)
SELECT f.*, min(s.section) AS stock_section
FROM placed f JOIN placed s USING (publisher_id, release_id, country)
WHERE s.dataset = 'gross_opening_stocks'
  AND f.dataset IN ('total_production', 'domestic_consumption', 'exports_crop_year')
GROUP BY ALL HAVING bool_and(s.section <> f.section)
