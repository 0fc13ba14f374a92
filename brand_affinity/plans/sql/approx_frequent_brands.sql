-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events}
SELECT brand_cd, count(*) AS est_events FROM events
WHERE brand_cd IS NOT NULL GROUP BY brand_cd HAVING count(*) >= 20
