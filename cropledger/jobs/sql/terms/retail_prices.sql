-- The last positive retail price of a country and year.
-- uses: tidy_retail_prices
SELECT publisher_id, release_id, country, calendar_year,
       last(retail_dollars_per_lb ORDER BY col_no, row_no) AS retail_dollars_per_lb
FROM tidy_retail_prices WHERE retail_dollars_per_lb > 0
GROUP BY ALL
