-- uses: facts
WITH marked AS (
    SELECT *, amount IS DISTINCT FROM lag(amount) OVER history AS is_change FROM facts
    WINDOW history AS (PARTITION BY publisher_id, dataset, section, country, period_year
                       ORDER BY release_id)
), numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER history)::INTEGER AS version_no FROM marked
    WINDOW history AS (PARTITION BY publisher_id, dataset, section, country, period_year
                       ORDER BY release_id)
)
SELECT publisher_id, dataset, section, country, period_year, version_no, min(amount) AS amount,
       min(release_id) AS from_release_id,
       lead(min(release_id)) OVER (PARTITION BY publisher_id, dataset, section, country, period_year
                                   ORDER BY version_no) AS to_release_id,
       count(*) AS times_reported
FROM numbered GROUP BY 1, 2, 3, 4, 5, 6
