-- uses: facts
WITH trade AS (
    SELECT publisher_id, release_id, replace(dataset, 'non_member_', '') AS flow, country,
           period_year AS calendar_year, sum(amount) AS amount
    FROM facts WHERE replace(dataset, 'non_member_', '') IN ('imports', 're_exports')
    GROUP BY ALL
)
FROM (SELECT publisher_id, release_id, flow, composite_name, calendar_year,
             count(*) AS members_reporting, sum(amount) AS members_1k_bags
      FROM trade JOIN (SELECT DISTINCT * FROM composite_members) ON country = member_name
      GROUP BY ALL)
LEFT JOIN (SELECT * RENAME (country AS composite_name, amount AS reported_1k_bags) FROM trade)
    USING (publisher_id, release_id, flow, composite_name, calendar_year)
