-- uses: facts
WITH restated AS (
    SELECT publisher_id, dataset, list(amount ORDER BY release_id) AS amounts
    FROM facts GROUP BY publisher_id, dataset, section, country, period_year HAVING count(*) > 1
)
SELECT publisher_id, dataset, count(*) AS restated_figures,
       count(*) FILTER (list_min(amounts) < list_max(amounts)) AS revised_figures,
       avg(change) AS mean_log_change, avg(abs(change)) AS mean_abs_log_change
FROM (SELECT *, ln(if(amounts[1] > 0 AND amounts[-1] > 0, amounts[-1] / amounts[1], NULL)) AS change
      FROM restated)
GROUP BY ALL
