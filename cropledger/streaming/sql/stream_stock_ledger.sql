-- uses: ledger
SELECT publisher_id, release_id, country, harvest_group, crop_year, crop_year_beg,
       COLUMNS('_1k_bags')
FROM ledger
