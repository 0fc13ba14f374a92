-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH views_w AS (
  SELECT dt, pcid, CAST(itemid AS VARCHAR) AS itemid,
         CASE WHEN isnan(staytime) THEN NULL ELSE staytime END AS staytime, view_ts
  FROM user_item_view
),
member_links AS (
  SELECT m.pcid, CAST(v.cust_no AS VARCHAR) AS account
  FROM user_pcid_map m JOIN vip_user_info v ON CAST(m.userid AS VARCHAR) = CAST(v.cust_no AS VARCHAR)
  WHERE v.ec_cust_grd_cd IS NOT NULL
),
brand_pairs AS (
  SELECT DISTINCT CAST(prd_id AS VARCHAR) AS prd_cd, CAST(brd_id AS VARCHAR) AS brand_cd
  FROM product WHERE deal_flag = 'N'
),
events AS (
  SELECT a.dt, a.pcid AS userid, c.brand_cd, a.staytime, a.view_ts
  FROM views_w a JOIN member_links b ON a.pcid = b.pcid JOIN brand_pairs c ON a.itemid = c.prd_cd
),
tot AS (SELECT userid, coalesce(sum(staytime), 0.0) AS tot FROM events GROUP BY userid),
stay AS (SELECT userid, brand_cd, coalesce(sum(staytime), 0.0) AS stay FROM events WHERE brand_cd IS NOT NULL GROUP BY userid, brand_cd),
shares AS (
  SELECT s.userid, s.brand_cd,
         CASE WHEN s.stay = 0 THEN 0.0 WHEN t.tot = 0 THEN NULL ELSE s.stay / t.tot END AS staytime_ratio
  FROM stay s JOIN tot t USING (userid)
)
SELECT userid, brand_cd, staytime_ratio FROM shares
