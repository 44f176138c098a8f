-- Imports beside re-exports before population is attached.
-- uses: tidy_member_trade, tidy_nonmember_trade
WITH flows AS (FROM tidy_member_trade UNION ALL FROM tidy_nonmember_trade)
SELECT coalesce(i.publisher_id, r.publisher_id) AS publisher_id,
       coalesce(i.release_id, r.release_id) AS release_id,
       coalesce(i.region, r.region) AS region, coalesce(i.country, r.country) AS country,
       coalesce(i.ico_member, r.ico_member) AS ico_member,
       coalesce(i.calendar_year, r.calendar_year) AS calendar_year,
       i.amount_1k_bags AS imports_1k_bags, i.amount_kg AS imports_kg, i.amount_lb AS imports_lb,
       r.amount_1k_bags AS re_exports_1k_bags, r.amount_kg AS re_exports_kg,
       r.amount_lb AS re_exports_lb
FROM (FROM flows WHERE dataset LIKE '%imports') i
FULL JOIN (FROM flows WHERE dataset LIKE '%re_exports') r
    ON i.publisher_id = r.publisher_id AND i.release_id = r.release_id
    AND i.region IS NOT DISTINCT FROM r.region AND i.country IS NOT DISTINCT FROM r.country
    AND i.ico_member = r.ico_member AND i.calendar_year = r.calendar_year
