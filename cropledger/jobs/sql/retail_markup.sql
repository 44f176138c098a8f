-- uses: retail_prices, annual_prices
SELECT r.*, annual_cents / 100 AS benchmark_dollars_per_lb,
       retail_dollars_per_lb - benchmark_dollars_per_lb AS margin_dollars_per_lb,
       retail_dollars_per_lb / benchmark_dollars_per_lb AS markup
FROM retail_prices r
LEFT JOIN (FROM annual_prices WHERE indicator_name = 'composite_indicator')
    USING (publisher_id, release_id, calendar_year)
