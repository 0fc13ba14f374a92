-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH views_w AS (
  SELECT dt, pcid, CAST(itemid AS VARCHAR) AS itemid,
         CASE WHEN isnan(staytime) THEN NULL ELSE staytime END AS staytime, view_ts
  FROM user_item_view WHERE dt BETWEEN '20260901' AND '20261231'
),
brand_pairs AS (
  SELECT DISTINCT CAST(prd_id AS VARCHAR) AS prd_cd, CAST(brd_id AS VARCHAR) AS brand_cd
  FROM product WHERE deal_flag = 'N'
)
SELECT a.dt, a.pcid AS userid, a.itemid, c.brand_cd, a.staytime FROM views_w a JOIN brand_pairs c ON a.itemid = c.prd_cd
