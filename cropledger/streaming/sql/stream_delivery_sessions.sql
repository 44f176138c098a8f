WITH marked AS (
    SELECT *, landed_at > lag(landed_at) OVER (PARTITION BY publisher_id ORDER BY landed_at)
                          + INTERVAL 30 MINUTES AS follows_gap
    FROM (SELECT DISTINCT * FROM report_rows)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY publisher_id ORDER BY landed_at)
                  AS session_no
    FROM marked
)
SELECT publisher_id, min(landed_at) AS session_start, max(landed_at) AS session_end,
       count(*) AS row_count, count(DISTINCT (release_id, dataset, file_name)) AS sheet_count
FROM numbered GROUP BY publisher_id, session_no
