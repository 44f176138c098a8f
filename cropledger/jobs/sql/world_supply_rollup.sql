-- uses: ledger
SELECT publisher_id, release_id, crop_year_beg,
       if(grouping(l.harvest_group) = 1, 'all', coalesce(l.harvest_group, 'none')) AS harvest_group,
       count(DISTINCT country) AS country_count,
       coalesce(sum(production_1k_bags), 0) AS production,
       coalesce(sum(consumption_1k_bags), 0) AS consumption,
       coalesce(sum(exports_1k_bags), 0) AS exports,
       sum(closestock_1k_bags) AS closestock, sum(imports_1k_bags) AS imports,
       if(consumption + exports > 0, closestock / (consumption + exports), NULL) AS stocks_to_use
FROM ledger l
GROUP BY publisher_id, release_id, crop_year_beg, ROLLUP (l.harvest_group)
