-- uses: annual_prices, quotes
SELECT publisher_id, release_id, indicator_name, calendar_year, annual_cents,
       count(month_no) AS month_count, avg(price_cents) AS monthly_mean_cents,
       count(*) FILTER (month_no = 1) > 0 AS has_january,
       if(month_count = 12, abs(monthly_mean_cents - annual_cents) <= 0.005 * annual_cents, NULL)
           AS agrees
FROM annual_prices LEFT JOIN quotes USING (publisher_id, release_id, indicator_name, calendar_year)
GROUP BY 1, 2, 3, 4, 5
