-- uses: figures
SELECT publisher_id, release_id, country, period_year AS calendar_year, amount AS exports_1k_bags,
       amount * 1000 * 60 AS exports_kg, exports_kg * 2.20462262185e0 AS exports_lb
FROM figures WHERE dataset = 'exports_calendar_year'
