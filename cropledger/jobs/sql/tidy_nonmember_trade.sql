-- uses: figures
SELECT publisher_id, release_id, dataset, section AS region, country, 'non-member' AS ico_member,
       period_year AS calendar_year, amount AS amount_1k_bags, amount * 1000 * 60 AS amount_kg,
       amount_kg * 2.20462262185e0 AS amount_lb
FROM figures WHERE dataset IN ('non_member_imports', 'non_member_re_exports')
