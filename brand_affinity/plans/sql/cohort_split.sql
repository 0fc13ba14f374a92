-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares},
{exposure}
SELECT 'all' AS cohort, userid, brand_cd, staytime_ratio FROM flagged
UNION ALL
SELECT CASE WHEN userid IN (SELECT userid FROM unexposed) THEN 'unexposed' ELSE 'exposed' END,
       userid, brand_cd, staytime_ratio FROM flagged
