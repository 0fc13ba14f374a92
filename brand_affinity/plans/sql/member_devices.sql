-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH member_links AS (
  SELECT m.pcid, CAST(v.cust_no AS VARCHAR) AS account
  FROM user_pcid_map m JOIN vip_user_info v ON CAST(m.userid AS VARCHAR) = CAST(v.cust_no AS VARCHAR)
  WHERE v.ec_cust_grd_cd IS NOT NULL
)
SELECT pcid, account FROM member_links
