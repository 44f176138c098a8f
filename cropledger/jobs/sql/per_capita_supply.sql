-- uses: facts, population_dimension
WITH per_person AS (
    SELECT publisher_id, release_id, dataset, section, f.country, period_year AS crop_year_beg,
           max(p.population_mid) AS population_mid,
           if(max(p.population_mid) > 0, min(amount) * 1000 * 60 / max(p.population_mid), NULL)
               AS kg_per_person
    FROM facts f
    LEFT JOIN country_aliases a ON a.alias_set = 'producer' AND a.country = f.country
    LEFT JOIN population_dimension p
        ON p.country = coalesce(a.country_pop, f.country) AND p.year = period_year
    WHERE dataset IN ('gross_opening_stocks', 'total_production', 'domestic_consumption',
                      'exports_crop_year')
    GROUP BY ALL
)
SELECT *, if(kg_per_person IS NULL, NULL, rank() OVER year_rows)::INTEGER AS per_person_rank
FROM per_person
WINDOW year_rows AS (PARTITION BY publisher_id, release_id, dataset, crop_year_beg
                     ORDER BY kg_per_person DESC NULLS LAST)
