-- uses: trade_flows
WITH totals AS (
    SELECT publisher_id, release_id, calendar_year,
           if(grouping(t.region) = 1, 'all', coalesce(t.region, 'none')) AS region,
           coalesce(t.ico_member, 'all') AS ico_member, count(DISTINCT country) AS country_count,
           coalesce(sum(imports_1k_bags), 0) AS imports_1k_bags,
           coalesce(sum(re_exports_1k_bags), 0) AS re_exports_1k_bags
    FROM trade_flows t
    GROUP BY publisher_id, release_id, calendar_year, CUBE (t.region, t.ico_member)
)
SELECT t.*, if(o.imports_1k_bags > 0, t.imports_1k_bags / o.imports_1k_bags, NULL) AS import_share
FROM totals t JOIN (FROM totals WHERE region = 'all' AND ico_member = 'all') o
    USING (publisher_id, release_id, calendar_year)
