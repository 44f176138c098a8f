-- uses: grower_facts, annual_prices
SELECT publisher_id, release_id, section, country, calendar_year, indicator_name,
       amount AS paid_cents, annual_cents AS benchmark_cents,
       annual_cents - amount AS spread_cents, amount / annual_cents AS grower_share,
       (rank() OVER (PARTITION BY publisher_id, release_id, indicator_name, calendar_year
                     ORDER BY amount DESC))::INTEGER AS price_rank
FROM grower_facts JOIN annual_prices USING (publisher_id, release_id, indicator_name, calendar_year)
