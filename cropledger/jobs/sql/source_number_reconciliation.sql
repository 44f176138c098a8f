-- uses: any_sheet_rows
WITH numbers AS (
    SELECT *, generate_subscripts(numbers, 1) AS col_no, unnest(numbers) AS number
    FROM any_sheet_rows WHERE row_no >= 5
)
SELECT publisher_id, release_id, dataset, file_name,
       CASE WHEN NOT n.is_current THEN 'superseded'
            WHEN NOT n.has_layout THEN 'unclaimed'
            WHEN n.row_no > n.body_end THEN 'cut'
            WHEN if(dataset = 'indicator_prices', h.cells[col_no] IS NULL, h.years[col_no] IS NULL)
                THEN 'unused_column'
            WHEN n.row_role IN ('marker', 'dropped') THEN 'subtotal'
            WHEN dataset IN ('imports', 're_exports') AND n.label IN (SELECT combined_name FROM combined_series)
                THEN 'combined'
            ELSE 'kept' END AS fate,
       count(*) AS cell_count, count(DISTINCT n.row_no) AS row_count, sum(abs(number)) AS value_sum
FROM numbers n LEFT JOIN (FROM any_sheet_rows WHERE row_no = 4) h USING (publisher_id, release_id, dataset, file_name)
WHERE col_no >= 2 AND number IS NOT NULL
GROUP BY ALL
