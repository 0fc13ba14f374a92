restricted AS (
  SELECT DISTINCT CAST(brd_id AS VARCHAR) AS brd_id FROM dealteminfo
  WHERE cate1 IN ('5230118', '5230124', '5230131', '5230147', '5230152', '5230166', '5230173')
    AND brd_id IS NOT NULL
),
flagged AS (
  SELECT r.userid, r.brand_cd, r.staytime_ratio, (x.brd_id IS NOT NULL) AS restricted
  FROM ratings r LEFT JOIN restricted x ON r.brand_cd = x.brd_id
),
unexposed AS (SELECT userid FROM flagged GROUP BY userid HAVING NOT bool_or(restricted))
