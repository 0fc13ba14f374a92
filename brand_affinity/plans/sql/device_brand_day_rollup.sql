-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events}
SELECT dt, userid, brand_cd, count(*) AS events, coalesce(sum(staytime), 0.0) AS dwell
FROM events GROUP BY dt, userid, brand_cd
