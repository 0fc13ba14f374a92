-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events}
SELECT userid, count(*) AS events, count(brand_cd) AS branded, count(DISTINCT brand_cd) AS brands,
       coalesce(sum(staytime), 0.0) AS dwell, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days
FROM events GROUP BY userid
