-- uses: grower_facts, annual_prices
WITH fits AS (
    SELECT publisher_id, release_id, section, country, indicator_name, count(*) AS year_count,
           regr_slope(ln(amount), ln(annual_cents)) AS elasticity,
           if(min(amount) < max(amount), regr_r2(ln(amount), ln(annual_cents)), NULL) AS r_squared
    FROM grower_facts
    JOIN annual_prices USING (publisher_id, release_id, indicator_name, calendar_year)
    WHERE amount > 0
    GROUP BY ALL HAVING year_count >= 5 AND count(DISTINCT annual_cents) > 1
)
SELECT * REPLACE (if(abs(elasticity) <= 1e-9, 0, elasticity) AS elasticity,
                  if(abs(r_squared) <= 1e-9, 0, r_squared) AS r_squared)
FROM fits
