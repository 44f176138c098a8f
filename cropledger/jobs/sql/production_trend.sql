-- uses: facts
WITH fits AS (
    SELECT publisher_id, release_id, section, country, count(*) AS year_count,
           regr_slope(amount, period_year) AS slope,
           if(min(amount) < max(amount), regr_r2(amount, period_year), NULL) AS r_squared,
           max(period_year) + 1 AS next_year,
           regr_intercept(amount, period_year) + slope * next_year AS projected_1k_bags
    FROM facts WHERE dataset = 'total_production'
    GROUP BY 1, 2, 3, 4 HAVING year_count >= 5
)
SELECT * REPLACE (if(abs(slope) <= 1e-9, 0, slope) AS slope,
                  if(abs(r_squared) <= 1e-9, 0, r_squared) AS r_squared,
                  if(abs(projected_1k_bags) <= 1e-9, 0, projected_1k_bags) AS projected_1k_bags)
FROM fits
