-- uses: facts
SELECT publisher_id, release_id, period_year AS crop_year_beg,
       (row_number() OVER ranked)::INTEGER AS producer_rank, country, section,
       amount AS production_1k_bags, amount / sum(amount) OVER world AS world_share,
       sum(amount) OVER ranked / sum(amount) OVER world AS running_share
FROM facts WHERE dataset = 'total_production' AND amount > 0
WINDOW world AS (PARTITION BY publisher_id, release_id, period_year),
       ranked AS (world ORDER BY amount DESC, country, section)
QUALIFY producer_rank <= 10
