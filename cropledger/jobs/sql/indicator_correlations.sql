-- uses: quotes
SELECT publisher_id, release_id, a.indicator_name AS indicator_a, b.indicator_name AS indicator_b,
       count(*) AS month_count,
       if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
          corr(a.log_return, b.log_return), NULL) AS correlation,
       avg(a.price_cents / b.price_cents) AS mean_price_ratio
FROM quotes a JOIN quotes b USING (publisher_id, release_id, month_index)
WHERE a.indicator_name < b.indicator_name AND a.log_return + b.log_return IS NOT NULL
GROUP BY ALL HAVING month_count >= 12
