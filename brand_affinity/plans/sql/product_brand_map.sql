-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH brand_pairs AS (
  SELECT DISTINCT CAST(prd_id AS VARCHAR) AS prd_cd, CAST(brd_id AS VARCHAR) AS brand_cd
  FROM product WHERE deal_flag = 'N'
)
SELECT prd_cd, brand_cd FROM brand_pairs
