-- uses: facts
SELECT g.publisher_id, g.release_id, g.dataset, row_no, col_no, g.country, g.period_year,
       coalesce(g.amount, f.amount) AS amount,
       if(g.amount IS NULL, f.release_id, g.release_id) AS source_release_id
FROM figures g
ASOF LEFT JOIN facts f ON f.publisher_id = g.publisher_id AND f.dataset = g.dataset
    AND f.section = coalesce(g.section, '') AND f.country = g.country
    AND f.period_year = g.period_year AND g.release_id > f.release_id
WHERE g.country <> ''
