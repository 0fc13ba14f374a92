-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares},
{start_factors},
{epoch},
est30 AS (
  SELECT r.userid, r.brand_cd, r.staytime_ratio AS r, sum(p.v * q.v) AS est
  FROM ratings r JOIN p30 p ON p.id = r.userid JOIN q30 q ON q.id = r.brand_cd AND q.f = p.f
  GROUP BY r.userid, r.brand_cd, r.staytime_ratio
)
SELECT CAST(epoch AS INTEGER) AS epoch, ratings, rmse FROM (
  SELECT 0 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est0 UNION ALL
  SELECT 1 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est1 UNION ALL
  SELECT 2 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est2 UNION ALL
  SELECT 3 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est3 UNION ALL
  SELECT 4 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est4 UNION ALL
  SELECT 5 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est5 UNION ALL
  SELECT 6 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est6 UNION ALL
  SELECT 7 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est7 UNION ALL
  SELECT 8 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est8 UNION ALL
  SELECT 9 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est9 UNION ALL
  SELECT 10 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est10 UNION ALL
  SELECT 11 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est11 UNION ALL
  SELECT 12 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est12 UNION ALL
  SELECT 13 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est13 UNION ALL
  SELECT 14 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est14 UNION ALL
  SELECT 15 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est15 UNION ALL
  SELECT 16 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est16 UNION ALL
  SELECT 17 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est17 UNION ALL
  SELECT 18 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est18 UNION ALL
  SELECT 19 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est19 UNION ALL
  SELECT 20 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est20 UNION ALL
  SELECT 21 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est21 UNION ALL
  SELECT 22 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est22 UNION ALL
  SELECT 23 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est23 UNION ALL
  SELECT 24 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est24 UNION ALL
  SELECT 25 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est25 UNION ALL
  SELECT 26 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est26 UNION ALL
  SELECT 27 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est27 UNION ALL
  SELECT 28 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est28 UNION ALL
  SELECT 29 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est29 UNION ALL
  SELECT 30 AS epoch, count(*) AS ratings,
         sqrt(avg(power(r - greatest(least(est, 1.0), 0.0), 2))) AS rmse FROM est30
)
