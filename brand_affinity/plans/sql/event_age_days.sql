-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
WITH {events}
SELECT dt, userid, brand_cd, staytime,
       CAST(datediff('day', strptime(dt, '%Y%m%d')::DATE, DATE '2026-12-31') AS INTEGER) AS age
FROM events
