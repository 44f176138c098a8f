-- uses: imports_re_exports
SELECT publisher_id, release_id, region, country, ico_member, calendar_year,
       imports_kg - coalesce(re_exports_kg, 0) AS net_kg,
       if(imports_kg > 0, re_exports_kg / imports_kg, NULL) AS re_export_share,
       if(population_mid > 0, net_kg / population_mid, NULL) AS net_kg_per_person
FROM imports_re_exports WHERE imports_kg IS NOT NULL
