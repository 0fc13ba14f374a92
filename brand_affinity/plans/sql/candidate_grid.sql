-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares}
SELECT u.userid, b.brand_cd, (r.userid IS NOT NULL) AS rated
FROM (SELECT DISTINCT userid FROM ratings) u CROSS JOIN (SELECT DISTINCT brand_cd FROM ratings) b
LEFT JOIN ratings r ON r.userid = u.userid AND r.brand_cd = b.brand_cd
