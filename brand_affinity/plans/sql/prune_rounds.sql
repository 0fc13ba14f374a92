-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
per_round AS (
  SELECT 0 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r0 UNION ALL
  SELECT 1 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r1 UNION ALL
  SELECT 2 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r2 UNION ALL
  SELECT 3 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r3 UNION ALL
  SELECT 4 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r4 UNION ALL
  SELECT 5 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r5 UNION ALL
  SELECT 6 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r6 UNION ALL
  SELECT 7 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r7 UNION ALL
  SELECT 8 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r8 UNION ALL
  SELECT 9 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r9 UNION ALL
  SELECT 10 AS round, count(*) AS rows, count(DISTINCT userid) AS users, count(DISTINCT brand_cd) AS brands FROM r10
),
first_still AS (
  SELECT min(a.round) AS last FROM per_round a JOIN per_round b ON b.round = a.round - 1 WHERE a.rows = b.rows
)
SELECT CAST(round AS INTEGER) AS round, rows, users, brands FROM per_round, first_still
WHERE round >= 1 AND round <= last
