-- uses: facts
WITH shares AS (
    SELECT publisher_id, release_id, period_year AS calendar_year, country,
           sum(amount) / sum(sum(amount)) OVER (PARTITION BY publisher_id, release_id, period_year)
               AS share
    FROM facts WHERE dataset = 'exports_calendar_year' AND amount > 0
    GROUP BY 1, 2, 3, 4
)
SELECT publisher_id, release_id, calendar_year, count(*) AS exporter_count,
       sum(share * share) AS hhi, list_sum(max(share, 3)) AS top3_share,
       first(country ORDER BY share DESC, country) AS top_country
FROM shares GROUP BY ALL
