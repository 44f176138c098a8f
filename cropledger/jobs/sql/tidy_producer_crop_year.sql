-- uses: figures
SELECT publisher_id, release_id, dataset, country, replace(section, ' group', '') AS harvest_group,
       header_text AS crop_year, period_year AS crop_year_beg, period_year + 1 AS crop_year_end,
       amount AS amount_1k_bags, amount * 1000 * 60 AS amount_kg,
       amount_kg * 2.20462262185e0 AS amount_lb
FROM figures
WHERE dataset IN ('gross_opening_stocks', 'total_production', 'domestic_consumption',
                  'exports_crop_year')
