-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares},
{exposure}
SELECT count(DISTINCT userid) AS rated_users,
       count(DISTINCT userid) FILTER (WHERE restricted) AS exposed_users,
       count(DISTINCT userid) - count(DISTINCT userid) FILTER (WHERE restricted) AS unexposed_users,
       (SELECT count(*) FROM restricted) AS restricted_brands,
       count(DISTINCT brand_cd) FILTER (WHERE restricted) AS rated_restricted_brands
FROM flagged
