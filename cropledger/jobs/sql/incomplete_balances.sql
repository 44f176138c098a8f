-- uses: ledger
SELECT publisher_id, release_id, country, harvest_group, crop_year,
       concat_ws(',', if(openstock_kg IS NULL, 'openstock', NULL),
                      if(production_kg IS NULL, 'production', NULL),
                      if(consumption_kg IS NULL, 'consumption', NULL),
                      if(exports_kg IS NULL, 'exports', NULL)) AS missing_inputs,
       stock_adj_1k_bags
FROM ledger WHERE openstock_kg + production_kg + consumption_kg + exports_kg IS NULL
