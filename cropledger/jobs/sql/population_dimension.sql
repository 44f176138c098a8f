WITH counts AS (
    SELECT location_name AS country, time_year AS year,
           if(isfinite(tpopulation1jan), tpopulation1jan * 1000, NULL) AS population_boy,
           if(isfinite(tpopulation1july), tpopulation1july * 1000, NULL) AS population_mid
    FROM (SELECT DISTINCT * FROM population_rows)
)
FROM counts
UNION ALL
SELECT composite_name, year, coalesce(sum(population_boy), 0), coalesce(sum(population_mid), 0)
FROM counts JOIN (SELECT DISTINCT * FROM composite_members) ON country = member_name
GROUP BY ALL
