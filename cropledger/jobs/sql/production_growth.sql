-- uses: facts
SELECT publisher_id, release_id, section, country, f.period_year AS crop_year_beg,
       f.amount AS production_1k_bags,
       f.amount / max(e.amount) FILTER (e.period_year = f.period_year - 1 AND e.amount > 0) - 1
           AS growth,
       avg(e.amount) FILTER (e.period_year > f.period_year - 5) AS mean_5y,
       count(*) FILTER (e.period_year > f.period_year - 5) AS years_in_mean,
       coalesce(f.amount > max(e.amount) FILTER (e.period_year < f.period_year), false) AS is_record
FROM facts f JOIN facts e USING (publisher_id, release_id, dataset, section, country)
WHERE dataset = 'total_production' AND e.period_year <= f.period_year
GROUP BY 1, 2, 3, 4, 5, 6
