-- uses: facts
SELECT publisher_id, release_id, country, replace(section, ' group', '') AS harvest_group,
       period_year AS calendar_year, w * amount + (1 - w) * earlier AS spread_1k_bags,
       reported_1k_bags,
       if(reported_1k_bags > 0, spread_1k_bags / reported_1k_bags, NULL) AS ratio
FROM facts
JOIN (VALUES ('April group', 0.75e0), ('July group', 0.5e0), ('October group', 0.25e0))
    weights(section, w) USING (section)
JOIN (SELECT * EXCLUDE (period_year, amount), period_year + 1 AS period_year, amount AS earlier
      FROM facts) USING (publisher_id, release_id, dataset, section, country, period_year)
LEFT JOIN (SELECT publisher_id, release_id, country, period_year, sum(amount) AS reported_1k_bags
           FROM facts WHERE dataset = 'exports_calendar_year' GROUP BY ALL)
    USING (publisher_id, release_id, country, period_year)
WHERE dataset = 'exports_crop_year'
