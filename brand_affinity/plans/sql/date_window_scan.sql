-- DuckDB SQL over the five source tables, with the default job settings:
-- window 20260901..20261231 (target 2026-12-31, 121 days), brand threshold 20,
-- device threshold 5, the seven toddler categories, k = 10.
SELECT dt, pcid, itemid, staytime, view_ts FROM user_item_view WHERE dt BETWEEN '20260901' AND '20261231'
