-- uses: stored_rows
SELECT label, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stored_rows WHERE row_no >= 5 AND label <> '' AND dataset <> 'indicator_prices'
GROUP BY label
QUALIFY estimated_count >= 0.0015e0 * total_rows
