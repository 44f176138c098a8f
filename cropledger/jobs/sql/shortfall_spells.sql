-- uses: ledger
WITH shortfalls AS (
    SELECT *, crop_year_beg - dense_rank()
              OVER (PARTITION BY publisher_id, release_id, country ORDER BY crop_year_beg) AS spell
    FROM ledger WHERE country IS NOT NULL AND imports_1k_bags > 0
)
SELECT publisher_id, release_id, country, min(crop_year_beg) AS first_year,
       max(crop_year_beg) AS last_year, count(DISTINCT crop_year_beg) AS year_count,
       sum(imports_1k_bags) AS total_imports, max(imports_1k_bags) AS peak_imports
FROM shortfalls GROUP BY publisher_id, release_id, country, spell
