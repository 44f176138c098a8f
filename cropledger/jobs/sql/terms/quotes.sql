-- The last positive number in an indicator's rows for a month, and that of the month before.
-- uses: indicator_cells
WITH monthly AS (
    SELECT publisher_id, release_id, indicator_name, calendar_year, m::INTEGER AS month_no,
           calendar_year * 12 + m - 1 AS month_index,
           last(amount ORDER BY col_no, row_no) AS price_cents
    FROM indicator_cells JOIN range(1, 13) months(m) ON label = monthname(make_date(2000, m, 1))
    WHERE calendar_year IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT *, ln(price_cents / previous_cents) AS log_return
FROM monthly
LEFT JOIN (SELECT publisher_id, release_id, indicator_name, month_index + 1 AS month_index,
                  price_cents AS previous_cents
           FROM monthly) USING (publisher_id, release_id, indicator_name, month_index)
