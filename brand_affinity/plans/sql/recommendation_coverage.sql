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
firsts AS (SELECT userid, min(rank) AS first_rank FROM kept GROUP BY userid)
SELECT k.brand_cd, count(*) AS users, count(*) FILTER (WHERE k.rank = f.first_rank) AS first,
       count(*) FILTER (WHERE k.observed) AS observed
FROM kept k JOIN firsts f USING (userid) GROUP BY k.brand_cd
