-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares},
{start_factors},
est0 AS MATERIALIZED (
  SELECT r.userid, r.brand_cd, r.staytime_ratio AS r, sum(p.v * q.v) AS est
  FROM ratings r JOIN p0 p ON p.id = r.userid JOIN q0 q ON q.id = r.brand_cd AND q.f = p.f
  GROUP BY r.userid, r.brand_cd, r.staytime_ratio
),
p1 AS MATERIALIZED (
  SELECT p.id, p.f, CASE WHEN a.den + 0.06 * nu.n * p.v = 0 THEN 0.0
                         ELSE p.v * a.num / (a.den + 0.06 * nu.n * p.v) END AS v
  FROM p0 p
  JOIN (SELECT x.userid, q.f, sum(q.v * x.r) AS num, sum(q.v * x.est) AS den
        FROM est0 x JOIN q0 q ON q.id = x.brand_cd GROUP BY x.userid, q.f) a ON a.userid = p.id AND a.f = p.f
  JOIN nu ON nu.userid = p.id
),
q1 AS MATERIALIZED (
  SELECT q.id, q.f, CASE WHEN a.den + 0.06 * nb.n * q.v = 0 THEN 0.0
                         ELSE q.v * a.num / (a.den + 0.06 * nb.n * q.v) END AS v
  FROM q0 q
  JOIN (SELECT x.brand_cd, p.f, sum(p.v * x.r) AS num, sum(p.v * x.est) AS den
        FROM est0 x JOIN p0 p ON p.id = x.userid GROUP BY x.brand_cd, p.f) a ON a.brand_cd = q.id AND a.f = q.f
  JOIN nb ON nb.brand_cd = q.id
)
SELECT 'u' AS side, id, f, v AS value FROM p1
UNION ALL
SELECT 'b' AS side, id, f, v AS value FROM q1
