-- uses: quotes
SELECT publisher_id, release_id, indicator_name, month_no, count(*) AS year_count,
       avg(price_cents / level) AS seasonal_index, min(price_cents / level) AS min_ratio,
       max(price_cents / level) AS max_ratio
FROM quotes
JOIN (SELECT publisher_id, release_id, indicator_name, calendar_year, avg(price_cents) AS level
      FROM quotes GROUP BY ALL HAVING count(*) = 12)
    USING (publisher_id, release_id, indicator_name, calendar_year)
GROUP BY ALL
