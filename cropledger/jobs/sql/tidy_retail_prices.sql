-- uses: sheet_rows, headed_cells
WITH year_cells AS (
    FROM headed_cells WHERE is_current AND dataset = 'retail_prices' AND period_year IS NOT NULL
), body AS (
    SELECT publisher_id, release_id, row_no, label,
           (publisher_id, release_id, row_no) IN
               (SELECT (publisher_id, release_id, row_no) FROM year_cells WHERE amount IS NOT NULL)
               AS priced
    FROM sheet_rows WHERE dataset = 'retail_prices'
    QUALIFY label <> '' AND row_no > 4
        AND row_no < max(row_no) OVER (PARTITION BY publisher_id, release_id)
), notes AS (
    SELECT publisher_id, release_id, label[1] AS mark,
           first(regexp_replace(label[3:], '^[\t-\r\x{85}\p{Z}]+', '') ORDER BY row_no) AS footnote
    FROM body WHERE NOT priced AND regexp_matches(label, '^[0-9] ')
    GROUP BY ALL
)
SELECT publisher_id, release_id, row_no, col_no, country, period_year AS calendar_year,
       amount AS retail_dollars_per_lb, footnote
FROM (SELECT *, regexp_extract(label, ' ([0-9])$', 1) AS mark,
             regexp_replace(label, '[\t-\r\x{85}\p{Z}]* [0-9]$', '') AS country
      FROM body WHERE priced)
JOIN year_cells USING (publisher_id, release_id, row_no)
LEFT JOIN notes USING (publisher_id, release_id, mark)
