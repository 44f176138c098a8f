-- Distinct rows of all sheets, with the label, and the number and the year in each cell.
SELECT *,
       bare[1] AS label,
       list_transform(bare, lambda c: CASE
           WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(c AS DOUBLE))
           THEN TRY_CAST(c AS DOUBLE) END) AS numbers,
       list_transform(cells, lambda c: TRY_CAST(regexp_extract(c, '^[0-9]{4}') AS INTEGER)) AS years
FROM (SELECT *,
             list_transform(cells, lambda c: regexp_replace(
                 c, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS bare
      FROM (SELECT DISTINCT * FROM report_rows))
