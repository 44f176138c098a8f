-- Each report with the publisher's newest older release of the same dataset.
SELECT *, lag(release_id) OVER (PARTITION BY publisher_id, dataset ORDER BY release_id)
              AS previous_release_id
FROM (SELECT DISTINCT publisher_id, release_id, dataset FROM report_rows)
