-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events},
{core},
{shares},
{start_factors},
{epoch},
{exposure},
{scores},
{top_lists},
cuts AS (
  SELECT a.userid, a.score AS cut_score FROM ranked a JOIN ranked b ON a.userid = b.userid AND b.rank = 11
  WHERE a.rank = 10 AND a.score = b.score
)
SELECT c.userid, c.cut_score, count(*) AS tied, count(*) FILTER (WHERE r.rank <= 10) AS inside
FROM cuts c JOIN ranked r ON r.userid = c.userid AND r.score = c.cut_score GROUP BY c.userid, c.cut_score
