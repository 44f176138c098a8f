-- uses: sheet_rows
WITH headers AS (
    SELECT publisher_id, release_id, dataset, count(y) AS year_columns,
           count(y) - count(DISTINCT y) AS repeated_years, count(h) - count(y) AS text_columns
    FROM (SELECT *, unnest(cells[2:]) AS h, unnest(years[2:]) AS y FROM sheet_rows WHERE row_no = 4)
    GROUP BY ALL
), bodies AS (
    SELECT publisher_id, release_id, dataset, count(*) FILTER (row_role = 'entry') AS entry_rows,
           if(bool_or(row_role = 'marker'),
              count(*) FILTER (row_role = 'entry' AND section IS NULL), 0) AS unsectioned_rows,
           count(*) FILTER (row_no > greatest(4, body_end) AND list_count(numbers[2:]) > 0)
               AS lost_rows
    FROM sheet_rows WHERE has_layout AND dataset <> 'indicator_prices'
    GROUP BY ALL
)
SELECT *, year_columns > 0 AND entry_rows > 0
          AND greatest(repeated_years, text_columns, unsectioned_rows, lost_rows) = 0 AS is_valid
FROM (SELECT publisher_id, release_id, dataset, coalesce(year_columns, 0) AS year_columns,
             coalesce(repeated_years, 0) AS repeated_years,
             coalesce(text_columns, 0) AS text_columns, entry_rows, unsectioned_rows, lost_rows
      FROM bodies LEFT JOIN headers USING (publisher_id, release_id, dataset))
