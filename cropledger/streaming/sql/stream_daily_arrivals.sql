SELECT publisher_id, event_at::DATE AS event_day, count(*) AS file_count,
       sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       count(*) FILTER (landed_at > event_at + INTERVAL 1 DAY) AS late_files,
       max(epoch_us(landed_at) - epoch_us(event_at)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT *, coalesce(published_at, landed_at) AS event_at FROM workbook_files)
GROUP BY ALL
