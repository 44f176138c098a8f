-- uses: facts
WITH RECURSIVE yearly AS (
    SELECT publisher_id, release_id, section, country, period_year AS crop_year_beg,
           max(amount) FILTER (dataset = 'gross_opening_stocks') AS stock,
           max(amount) FILTER (dataset = 'total_production') AS p,
           max(amount) FILTER (dataset = 'domestic_consumption') AS c,
           max(amount) FILTER (dataset = 'exports_crop_year') AS e
    FROM facts GROUP BY ALL
), chain AS (
    SELECT publisher_id, release_id, section, country, min(crop_year_beg) AS crop_year_beg,
           arg_min(stock, yearly.crop_year_beg) AS opening, max(yearly.crop_year_beg) AS last_year
    FROM yearly WHERE stock IS NOT NULL GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT publisher_id, release_id, section, country, crop_year_beg + 1,
           if(p + c + e IS NULL, opening,
              greatest(round_even((opening + p - c - e) * 100, 0) / 100, 0)), last_year
    FROM chain LEFT JOIN yearly USING (publisher_id, release_id, section, country, crop_year_beg)
    WHERE crop_year_beg < last_year
)
SELECT publisher_id, release_id, section, country, crop_year_beg, opening,
       balance IS NOT NULL AS has_flows, if(has_flows, greatest(balance, 0), opening) AS closing,
       if(balance < 0, -balance, 0) AS implied_imports, stock - opening AS drift
FROM (SELECT *, round_even((opening + p - c - e) * 100, 0) / 100 AS balance
      FROM chain LEFT JOIN yearly USING (publisher_id, release_id, section, country, crop_year_beg))
