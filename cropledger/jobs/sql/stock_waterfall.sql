-- uses: ledger
WITH steps AS (
    SELECT publisher_id, release_id, crop_year_beg, unnest([1, 2, 3, 4, 5, 6, 7]) AS step_no,
           unnest(['openstock', 'production', 'imports', 'adjusted_up', 'consumption', 'exports',
                   'adjusted_down']) AS step_name,
           unnest([sum(openstock_1k_bags), sum(production_1k_bags), sum(imports_1k_bags),
                   coalesce(sum(stock_adj_1k_bags) FILTER (stock_adj_1k_bags > 0), 0),
                   -sum(consumption_1k_bags), -sum(exports_1k_bags),
                   coalesce(sum(stock_adj_1k_bags) FILTER (stock_adj_1k_bags < 0), 0)])
               AS step_amount
    FROM ledger WHERE COLUMNS('_1k_bags') IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, coalesce(sum(step_amount) OVER (bars ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0)
              AS bar_start,
       sum(step_amount) OVER bars AS bar_end
FROM steps
WINDOW bars AS (PARTITION BY publisher_id, release_id, crop_year_beg ORDER BY step_no)
