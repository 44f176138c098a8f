-- uses: facts
WITH neighbours AS (
    SELECT publisher_id, release_id, dataset, section, country, period_year AS year_before,
           amount AS a, lead(period_year) OVER later AS year_after, lead(amount) OVER later AS b
    FROM facts
    WINDOW later AS (PARTITION BY publisher_id, release_id, dataset, section, country
                     ORDER BY period_year)
)
SELECT publisher_id, release_id, dataset, section, country, period_year, year_before, year_after,
       (a * (year_after - period_year) + b * (period_year - year_before))
           / (year_after - year_before) AS estimate
FROM (SELECT *, unnest(range(year_before + 1, year_after))::INTEGER AS period_year FROM neighbours)
