-- uses: sheet_rows, population_dimension
WITH reported AS (
    SELECT DISTINCT label, dataset IN ('imports', 're_exports') AS is_member,
           if(replace(dataset, 'non_member_', '') IN ('imports', 're_exports'),
              'importer', 'producer') AS alias_set
    FROM sheet_rows
    WHERE has_layout AND row_role = 'entry' AND label <> '' AND list_count(numbers[2:]) > 0
), importers AS (
    SELECT label FROM reported WHERE is_member
)
SELECT 'alias_never_reported' AS finding, country AS name
FROM country_aliases a ANTI JOIN reported r ON r.alias_set = a.alias_set AND label = country
UNION
SELECT 'alias_target_unknown', country_pop
FROM country_aliases WHERE country_pop NOT IN (SELECT country FROM population_dimension)
UNION
SELECT 'composite_member_unknown', member_name
FROM composite_members WHERE member_name NOT IN (SELECT location_name FROM population_rows)
UNION
SELECT 'importer_without_region', label
FROM importers WHERE label NOT IN (SELECT country FROM country_regions)
UNION
SELECT 'region_never_reported', country FROM country_regions WHERE country NOT IN (FROM importers)
UNION
SELECT 'pair_name_never_reported', name
FROM (SELECT unnest([combined_name, first_country, second_country]) AS name FROM combined_series)
WHERE name NOT IN (FROM importers)
UNION
SELECT 'population_name_ambiguous', country
FROM population_dimension GROUP BY country, year HAVING count(*) > 1
