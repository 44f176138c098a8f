-- uses: tidy_producer_calendar_year, trade_flows
SELECT *, if(exports_1k_bags + re_exports_1k_bags > 0,
             imports_1k_bags / (exports_1k_bags + re_exports_1k_bags), NULL) AS received_ratio
FROM (SELECT publisher_id, release_id, calendar_year,
             coalesce(sum(exports_1k_bags), 0) AS exports_1k_bags,
             coalesce(sum(re_exports_1k_bags), 0) AS re_exports_1k_bags,
             coalesce(sum(imports_1k_bags), 0) AS imports_1k_bags
      FROM (FROM tidy_producer_calendar_year UNION ALL BY NAME FROM trade_flows)
      GROUP BY ALL)
