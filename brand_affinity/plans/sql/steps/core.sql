r0 AS MATERIALIZED (SELECT dt, userid, brand_cd, staytime FROM events),
{prune_round}
