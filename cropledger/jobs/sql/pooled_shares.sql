-- uses: figures
SELECT a.publisher_id, a.release_id, a.dataset, combined_name, count(*) AS pair_count,
       coalesce(sum(a.amount), 0) AS first_sum, coalesce(sum(a.amount + b.amount), 0) AS pair_sum,
       first_sum / nullif(pair_sum, 0) AS share
FROM figures a
JOIN combined_series ON a.country = first_country AND a.period_year >= since_year
LEFT JOIN figures b ON b.publisher_id = a.publisher_id AND b.release_id = a.release_id
    AND b.dataset = a.dataset AND b.period_year = a.period_year AND b.country = second_country
WHERE a.dataset IN ('imports', 're_exports')
GROUP BY 1, 2, 3, 4
