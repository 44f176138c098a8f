-- uses: figures
SELECT publisher_id, release_id, dataset, coalesce(country, '') AS country,
       count(*) AS lost_figures, sum(amount) AS lost_1k_bags,
       min(period_year) AS first_year, max(period_year) AS last_year
FROM figures f
WHERE dataset IN ('total_production', 'domestic_consumption', 'exports_crop_year')
  AND amount IS NOT NULL
  AND NOT EXISTS (
      FROM figures o
      WHERE o.dataset = 'gross_opening_stocks' AND o.publisher_id = f.publisher_id
        AND o.release_id = f.release_id AND o.header_text = f.header_text
        AND o.country IS NOT DISTINCT FROM f.country AND o.section IS NOT DISTINCT FROM f.section)
GROUP BY ALL
