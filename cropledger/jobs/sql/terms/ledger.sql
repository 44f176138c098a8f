-- The stock ledger before population is attached.
-- uses: figures
WITH flows AS (
    SELECT o.publisher_id, o.release_id, o.country,
           replace(o.section, ' group', '') AS harvest_group, o.header_text AS crop_year,
           o.period_year AS crop_year_beg, o.period_year + 1 AS crop_year_end,
           o.amount AS openstock_1k_bags, o.amount * 1000 * 60 AS openstock_kg,
           openstock_kg * 2.20462262185e0 AS openstock_lb,
           p.amount AS production_1k_bags, p.amount * 1000 * 60 AS production_kg,
           production_kg * 2.20462262185e0 AS production_lb,
           c.amount AS consumption_1k_bags, c.amount * 1000 * 60 AS consumption_kg,
           consumption_kg * 2.20462262185e0 AS consumption_lb,
           e.amount AS exports_1k_bags, e.amount * 1000 * 60 AS exports_kg,
           exports_kg * 2.20462262185e0 AS exports_lb,
           [o.col_no, o.row_no, p.col_no, p.row_no, c.col_no, c.row_no, e.col_no, e.row_no] AS place
    FROM figures o
    LEFT JOIN figures p ON p.dataset = 'total_production'
        AND p.publisher_id = o.publisher_id AND p.release_id = o.release_id
        AND p.country IS NOT DISTINCT FROM o.country AND p.section IS NOT DISTINCT FROM o.section
        AND p.header_text = o.header_text
    LEFT JOIN figures c ON c.dataset = 'domestic_consumption'
        AND c.publisher_id = o.publisher_id AND c.release_id = o.release_id
        AND c.country IS NOT DISTINCT FROM o.country AND c.section IS NOT DISTINCT FROM o.section
        AND c.header_text = o.header_text
    LEFT JOIN figures e ON e.dataset = 'exports_crop_year'
        AND e.publisher_id = o.publisher_id AND e.release_id = o.release_id
        AND e.country IS NOT DISTINCT FROM o.country AND e.section IS NOT DISTINCT FROM o.section
        AND e.header_text = o.header_text
    WHERE o.dataset = 'gross_opening_stocks'
), balances AS (
    SELECT *,
           round_even((openstock_1k_bags + production_1k_bags - consumption_1k_bags
                       - exports_1k_bags) * 100, 0) / 100 AS bags,
           round_even((openstock_kg + production_kg - consumption_kg - exports_kg) * 100, 0) / 100
               AS kg,
           round_even((openstock_lb + production_lb - consumption_lb - exports_lb) * 100, 0) / 100
               AS lb
    FROM flows
)
SELECT * EXCLUDE (place, bags, kg, lb),
       if(bags > 0, bags, 0) AS closestock_1k_bags,
       if(kg > 0, kg, 0) AS closestock_kg,
       if(lb > 0, lb, 0) AS closestock_lb,
       if(bags < 0, -bags, 0) AS imports_1k_bags,
       if(kg < 0, -kg, 0) AS imports_kg,
       if(lb < 0, -lb, 0) AS imports_lb,
       if(country IS NULL, NULL, lead(openstock_1k_bags) OVER later - closestock_1k_bags)
           AS stock_adj_1k_bags,
       if(country IS NULL, NULL, lead(openstock_kg) OVER later - closestock_kg) AS stock_adj_kg,
       if(country IS NULL, NULL, lead(openstock_lb) OVER later - closestock_lb) AS stock_adj_lb
FROM balances
WINDOW later AS (PARTITION BY publisher_id, release_id, country ORDER BY crop_year_beg, place)
