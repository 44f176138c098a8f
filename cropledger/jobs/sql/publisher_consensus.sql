-- uses: latest_facts
SELECT dataset, section, country, period_year, count(*) AS publisher_count,
       median(amount) AS median_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM latest_facts GROUP BY ALL
