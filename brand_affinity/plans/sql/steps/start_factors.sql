fs AS (SELECT CAST(range AS INTEGER) AS f FROM range(20)),
p0 AS MATERIALIZED (
  SELECT u.userid AS id, fs.f,
         (CAST(('0x' || substr(md5('42|u|' || u.userid || '|' || CAST(fs.f AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS v
  FROM (SELECT DISTINCT userid FROM ratings) u CROSS JOIN fs
),
q0 AS MATERIALIZED (
  SELECT b.brand_cd AS id, fs.f,
         (CAST(('0x' || substr(md5('42|b|' || b.brand_cd || '|' || CAST(fs.f AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS v
  FROM (SELECT DISTINCT brand_cd FROM ratings) b CROSS JOIN fs
),
nu AS (SELECT userid, count(*) AS n FROM ratings GROUP BY userid),
nb AS (SELECT brand_cd, count(*) AS n FROM ratings GROUP BY brand_cd)
