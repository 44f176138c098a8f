-- uses: split_combined_series
SELECT publisher_id, release_id, dataset, region_name AS region, country, 'member' AS ico_member,
       calendar_year, coalesce(amount, estimate) AS amount_1k_bags,
       amount_1k_bags * 1000 * 60 AS amount_kg, amount_kg * 2.20462262185e0 AS amount_lb
FROM (SELECT *, period_year AS calendar_year FROM figures)
LEFT JOIN split_combined_series USING (publisher_id, release_id, dataset, country, calendar_year)
LEFT JOIN country_regions USING (country)
WHERE dataset IN ('imports', 're_exports')
  AND (country IS NULL OR country NOT IN (SELECT combined_name FROM combined_series))
