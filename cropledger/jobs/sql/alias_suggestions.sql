-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per code point.
-- uses: facts
WITH known AS (
    SELECT location_name AS suggestion FROM population_rows
    UNION SELECT composite_name FROM composite_members
    UNION SELECT country FROM country_aliases
), pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(lower(country || suggestion), '')), '')
                  AS letters,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS bytes
    FROM (SELECT country, count(*) AS fact_count FROM facts
          WHERE country NOT IN (FROM known) GROUP BY ALL)
    JOIN known ON abs(length(country) - length(suggestion)) <= 3
), measured AS (
    SELECT *, levenshtein(translate(lower(country), letters, bytes),
                          translate(lower(suggestion), letters, bytes))::INTEGER AS distance
    FROM pairs
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY distance, suggestion))::INTEGER
           AS suggestion_rank,
       suggestion, distance, fact_count
FROM measured WHERE distance <= 3
QUALIFY suggestion_rank <= 3
