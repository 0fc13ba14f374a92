views_w AS (
  SELECT dt, pcid, CAST(itemid AS VARCHAR) AS itemid,
         CASE WHEN isnan(staytime) THEN NULL ELSE staytime END AS staytime, view_ts
  FROM user_item_view WHERE dt BETWEEN '20260901' AND '20261231'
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
)
