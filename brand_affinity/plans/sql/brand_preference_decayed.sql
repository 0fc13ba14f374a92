-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
dcore AS (
  SELECT dt, userid, brand_cd,
         CAST(CAST(round_even(staytime * power(0.96, datediff('day', strptime(dt, '%Y%m%d')::DATE, DATE '2026-12-31') + 1), 0) AS BIGINT) AS DOUBLE) AS staytime
  FROM r10
),
tot AS (SELECT userid, coalesce(sum(staytime), 0.0) AS tot FROM dcore GROUP BY userid),
stay AS (SELECT userid, brand_cd, coalesce(sum(staytime), 0.0) AS stay FROM dcore WHERE brand_cd IS NOT NULL GROUP BY userid, brand_cd),
shares AS (
  SELECT s.userid, s.brand_cd,
         CASE WHEN s.stay = 0 THEN 0.0 WHEN t.tot = 0 THEN NULL ELSE s.stay / t.tot END AS staytime_ratio
  FROM stay s JOIN tot t USING (userid)
),
ratings AS MATERIALIZED (SELECT userid, brand_cd, staytime_ratio FROM shares WHERE staytime_ratio > 0),
{start_factors},
{epoch},
{exposure},
{scores},
{top_lists}
SELECT u.userid, coalesce(string_agg(k.brand_cd, ',' ORDER BY k.rank), '') AS brand,
       coalesce(string_agg(CAST(k.score AS VARCHAR), ',' ORDER BY k.rank), '') AS score, '' AS prdid
FROM users u LEFT JOIN kept k ON k.userid = u.userid GROUP BY u.userid
