-- uses: quotes
WITH RECURSIVE path AS (
    SELECT publisher_id, release_id, indicator_name, 0 AS months_ahead,
           max(month_index) AS last_month, count(previous_cents) AS pair_count,
           regr_slope(ln(price_cents), ln(previous_cents)) AS persistence,
           regr_intercept(ln(price_cents), ln(previous_cents)) AS intercept,
           ln(arg_max(price_cents, month_index)) AS level
    FROM quotes GROUP BY 1, 2, 3 HAVING pair_count >= 24 AND count(DISTINCT previous_cents) > 1
    UNION ALL
    SELECT * REPLACE (months_ahead + 1 AS months_ahead, intercept + persistence * level AS level)
    FROM path WHERE months_ahead < 12
)
SELECT publisher_id, release_id, indicator_name, months_ahead,
       ((last_month + months_ahead) // 12)::INTEGER AS calendar_year,
       ((last_month + months_ahead) % 12 + 1)::INTEGER AS month_no,
       pair_count, persistence, exp(level) AS forecast_cents
FROM path WHERE months_ahead > 0
