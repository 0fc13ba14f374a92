-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
s AS (
  SELECT 'before' AS stage, count(DISTINCT userid) AS users,
         count(DISTINCT brand_cd) + max(CASE WHEN brand_cd IS NULL THEN 1 ELSE 0 END) AS brands,
         count(*) AS events FROM r0
  UNION ALL
  SELECT 'after' AS stage, count(DISTINCT userid) AS users,
         count(DISTINCT brand_cd) + max(CASE WHEN brand_cd IS NULL THEN 1 ELSE 0 END) AS brands,
         count(*) AS events FROM r10
)
SELECT stage, users, brands, events,
       CASE WHEN users * brands > 0 THEN 100.0 * events / (users * brands) END AS density
FROM s
