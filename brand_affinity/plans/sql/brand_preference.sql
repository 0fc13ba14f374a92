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
{top_lists}
SELECT u.userid, coalesce(string_agg(k.brand_cd, ',' ORDER BY k.rank), '') AS brand,
       coalesce(string_agg(CAST(k.score AS VARCHAR), ',' ORDER BY k.rank), '') AS score, '' AS prdid
FROM users u LEFT JOIN kept k ON k.userid = u.userid GROUP BY u.userid
