-- uses: quotes
SELECT publisher_id, release_id, indicator_name, calendar_year, month_no, price_cents, log_return,
       if(count(log_return) OVER last_year >= 6, stddev_samp(log_return) OVER last_year, NULL)
           AS volatility_12m,
       1 - price_cents / max(price_cents) OVER so_far AS drawdown
FROM quotes
WINDOW so_far AS (PARTITION BY publisher_id, release_id, indicator_name ORDER BY month_index),
       last_year AS (so_far RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
