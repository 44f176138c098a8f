-- uses: figures
SELECT publisher_id, release_id, country,
       lower(replace(replace(section, chr(10), ''), ' ', '_')) AS indicator_name,
       period_year AS calendar_year, amount AS price_paid_cents_per_lb,
       amount / 100 AS price_paid_dollars_per_lb
FROM figures WHERE dataset = 'prices_paid_to_growers'
