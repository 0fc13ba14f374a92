-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH known AS (SELECT DISTINCT CAST(prd_id AS VARCHAR) AS prd FROM product),
per_day AS (
  SELECT v.dt,
         count(*) AS rows,
         count(*) FILTER (WHERE v.pcid IS NULL OR trim(v.pcid) = '') AS null_device,
         count(*) FILTER (WHERE v.itemid IS NULL) AS null_item,
         count(*) FILTER (WHERE v.itemid IS NOT NULL AND k.prd IS NULL) AS unknown_item,
         count(*) FILTER (WHERE v.staytime IS NULL OR isnan(v.staytime)) AS missing_dwell,
         count(*) FILTER (WHERE v.staytime = 0) AS zero_dwell,
         count(*) FILTER (WHERE v.staytime < 0) AS negative_dwell,
         count(*) FILTER (WHERE v.view_ts IS NOT NULL AND strftime(timezone('UTC', v.view_ts), '%Y%m%d') < v.dt) AS late
  FROM user_item_view v LEFT JOIN known k ON CAST(v.itemid AS VARCHAR) = k.prd
  GROUP BY v.dt
),
uniq AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, pcid, itemid, staytime, view_ts FROM user_item_view) GROUP BY dt)
SELECT p.dt, p.rows, p.null_device, p.null_item, p.unknown_item, p.missing_dwell, p.zero_dwell,
       p.negative_dwell, p.rows - u.n AS repeats, p.late
FROM per_day p JOIN uniq u USING (dt)
