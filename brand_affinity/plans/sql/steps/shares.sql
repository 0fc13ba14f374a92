tot AS (SELECT userid, coalesce(sum(staytime), 0.0) AS tot FROM r10 GROUP BY userid),
stay AS (SELECT userid, brand_cd, coalesce(sum(staytime), 0.0) AS stay FROM r10 WHERE brand_cd IS NOT NULL GROUP BY userid, brand_cd),
shares AS (
  SELECT s.userid, s.brand_cd,
         CASE WHEN s.stay = 0 THEN 0.0 WHEN t.tot = 0 THEN NULL ELSE s.stay / t.tot END AS staytime_ratio
  FROM stay s JOIN tot t USING (userid)
),
ratings AS MATERIALIZED (SELECT userid, brand_cd, staytime_ratio FROM shares WHERE staytime_ratio > 0)
