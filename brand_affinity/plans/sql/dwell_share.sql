-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
tot AS (SELECT userid, coalesce(sum(staytime), 0.0) AS tot FROM events GROUP BY userid),
stay AS (SELECT userid, brand_cd, coalesce(sum(staytime), 0.0) AS stay FROM events WHERE brand_cd IS NOT NULL GROUP BY userid, brand_cd),
shares AS (
  SELECT s.userid, s.brand_cd,
         CASE WHEN s.stay = 0 THEN 0.0 WHEN t.tot = 0 THEN NULL ELSE s.stay / t.tot END AS staytime_ratio
  FROM stay s JOIN tot t USING (userid)
)
SELECT userid, brand_cd, staytime_ratio FROM shares
