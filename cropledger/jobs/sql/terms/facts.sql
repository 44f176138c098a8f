-- The last figure in sheet order that has a country and an amount.
-- uses: figures
SELECT publisher_id, release_id, dataset, coalesce(section, '') AS section, country, period_year,
       last(amount ORDER BY col_no, row_no) AS amount
FROM figures WHERE country <> '' AND amount IS NOT NULL
GROUP BY ALL
