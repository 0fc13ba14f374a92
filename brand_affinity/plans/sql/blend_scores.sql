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
SELECT userid, brand_cd, score, observed FROM blend
