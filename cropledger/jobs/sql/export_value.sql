-- uses: grower_facts, annual_prices
SELECT publisher_id, release_id, country, calendar_year, exports_lb, count(amount) AS type_count,
       exports_lb * avg(amount) / 100 AS grower_value_dollars,
       exports_lb * avg(annual_cents) / 100 AS benchmark_value_dollars
FROM (SELECT publisher_id, release_id, country, period_year AS calendar_year,
             sum(amount * 1000 * 60 * 2.20462262185e0) AS exports_lb
      FROM facts WHERE dataset = 'exports_calendar_year' GROUP BY ALL)
LEFT JOIN grower_facts USING (publisher_id, release_id, country, calendar_year)
LEFT JOIN annual_prices USING (publisher_id, release_id, indicator_name, calendar_year)
GROUP BY 1, 2, 3, 4, 5
