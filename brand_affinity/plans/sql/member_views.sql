-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH views_w AS (
  SELECT dt, pcid, CAST(itemid AS VARCHAR) AS itemid,
         CASE WHEN isnan(staytime) THEN NULL ELSE staytime END AS staytime, view_ts
  FROM user_item_view WHERE dt BETWEEN '20260901' AND '20261231'
),
member_links AS (
  SELECT m.pcid, CAST(v.cust_no AS VARCHAR) AS account
  FROM user_pcid_map m JOIN vip_user_info v ON CAST(m.userid AS VARCHAR) = CAST(v.cust_no AS VARCHAR)
  WHERE v.ec_cust_grd_cd IS NOT NULL
)
SELECT a.dt, a.pcid AS userid, a.itemid, a.staytime FROM views_w a JOIN member_links b ON a.pcid = b.pcid
