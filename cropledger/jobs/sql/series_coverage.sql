-- uses: interpolate_gaps
WITH gaps AS (
    SELECT publisher_id, release_id, dataset, section, country, count(*) AS missing,
           count(DISTINCT year_before) AS runs, max(year_after - year_before - 1) AS longest
    FROM interpolate_gaps GROUP BY ALL
)
SELECT s.*, coalesce(missing, 0) AS years_missing, coalesce(runs, 0) AS gap_count,
       coalesce(longest, 0)::BIGINT AS longest_gap
FROM (SELECT publisher_id, release_id, dataset, section, country, min(period_year) AS first_year,
             max(period_year) AS last_year, count(*) AS years_present
      FROM facts GROUP BY ALL) s
LEFT JOIN gaps USING (publisher_id, release_id, dataset, section, country)
