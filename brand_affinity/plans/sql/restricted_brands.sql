-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH restricted AS (
  SELECT DISTINCT CAST(brd_id AS VARCHAR) AS brd_id FROM dealteminfo
  WHERE cate1 IN ('5230118', '5230124', '5230131', '5230147', '5230152', '5230166', '5230173')
    AND brd_id IS NOT NULL
)
SELECT brd_id FROM restricted
