-- Prices paid to growers, under the name that their coffee type has as an indicator.
-- uses: facts
SELECT *, period_year AS calendar_year,
       lower(replace(replace(section, chr(10), ''), ' ', '_')) AS indicator_name
FROM facts WHERE dataset = 'prices_paid_to_growers'
