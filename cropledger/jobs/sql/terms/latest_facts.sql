-- Each fact key's fact from the newest release that has one.
-- uses: facts
SELECT * FROM facts
QUALIFY release_id = max(release_id)
    OVER (PARTITION BY publisher_id, dataset, section, country, period_year)
