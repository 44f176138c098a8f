-- uses: figures
SELECT publisher_id, release_id, dataset, coalesce(section, '') AS section,
       coalesce(country, '') AS country, period_year, count(*) AS copies,
       count(DISTINCT amount) AS distinct_amounts, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM figures GROUP BY ALL HAVING copies > 1
