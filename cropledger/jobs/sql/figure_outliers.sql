-- uses: facts
WITH centred AS (
    SELECT *, median(amount) OVER series AS series_median FROM facts
    WINDOW series AS (PARTITION BY publisher_id, release_id, dataset, section, country)
    QUALIFY count(*) OVER series >= 8
)
SELECT *, (amount - series_median)
          / (1.4826 * nullif(median(abs(amount - series_median)) OVER series, 0)) AS score
FROM centred
WINDOW series AS (PARTITION BY publisher_id, release_id, dataset, section, country)
QUALIFY abs(score) > 6
