pred AS MATERIALIZED (
  SELECT p.id AS userid, q.id AS brand_cd, greatest(least(sum(p.v * q.v), 1.0), 0.0) AS est
  FROM p30 p JOIN q30 q ON p.f = q.f GROUP BY p.id, q.id
),
blend AS (
  SELECT x.userid, x.brand_cd, coalesce(r.staytime_ratio, x.est) AS score, (r.userid IS NOT NULL) AS observed
  FROM pred x LEFT JOIN ratings r ON r.userid = x.userid AND r.brand_cd = x.brand_cd
),
rounded AS (SELECT userid, brand_cd, round_even(score * 1000, 0) / 1000 AS score, observed FROM blend)
