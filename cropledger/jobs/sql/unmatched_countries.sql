-- uses: facts, population_dimension
WITH named AS (
    SELECT *, coalesce(country_pop, country) AS population_name
    FROM (SELECT *, if(replace(dataset, 'non_member_', '') IN ('imports', 're_exports'),
                       'importer', 'producer') AS alias_set FROM facts)
    LEFT JOIN (SELECT DISTINCT * FROM country_aliases) USING (alias_set, country)
)
SELECT alias_set, n.country, population_name,
       if(population_name IN (SELECT country FROM population_dimension),
          'missing_year', 'unknown_name') AS reason,
       count(*) AS fact_count, count(DISTINCT publisher_id) AS publisher_count,
       min(period_year) AS first_year, max(period_year) AS last_year
FROM named n ANTI JOIN population_dimension p ON p.country = population_name AND year = period_year
GROUP BY 1, 2, 3
