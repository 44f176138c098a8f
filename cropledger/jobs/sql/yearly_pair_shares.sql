-- uses: facts
SELECT a.publisher_id, a.release_id, a.dataset, a.section, combined_name,
       a.period_year AS calendar_year, a.amount AS first_amount, b.amount AS second_amount,
       a.amount + b.amount AS pair_total, a.amount / nullif(pair_total, 0) AS year_share
FROM facts a
JOIN combined_series ON a.country = first_country AND a.period_year >= since_year
LEFT JOIN facts b ON b.publisher_id = a.publisher_id AND b.release_id = a.release_id
    AND b.dataset = a.dataset AND b.section = a.section AND b.period_year = a.period_year
    AND b.country = second_country
WHERE a.dataset IN ('imports', 're_exports')
