ranked AS MATERIALIZED (
  SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, brand_cd) AS INTEGER) AS rank,
         brand_cd, score, observed FROM rounded
),
top AS (SELECT * FROM ranked WHERE rank <= 10),
flags AS (
  SELECT t.*, (t.brand_cd IN (SELECT brd_id FROM restricted)) AS is_restricted,
         (t.userid IN (SELECT userid FROM unexposed)) AS is_unexposed
  FROM top t
),
kept AS (SELECT userid, rank, brand_cd, score, observed FROM flags WHERE NOT (is_restricted AND is_unexposed)),
users AS (SELECT DISTINCT userid FROM ratings)
