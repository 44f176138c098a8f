-- uses: indicator_cells
SELECT publisher_id, release_id, calendar_year, m.first_cell AS calendar_month, indicator_name,
       m.amount AS indicator_price_cents_per_lb, m.amount / 100 AS indicator_price_dollars_per_lb,
       y.amount AS indicator_price_cents_per_lb_ann,
       y.amount / 100 AS indicator_price_dollars_per_lb_ann
FROM (FROM indicator_cells WHERE row_role = 'month') m
LEFT JOIN (FROM indicator_cells WHERE row_role = 'year') y
    USING (publisher_id, release_id, calendar_year, indicator_name)
