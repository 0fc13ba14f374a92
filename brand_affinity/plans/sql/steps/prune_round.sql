u<n> AS MATERIALIZED (
  SELECT * FROM r<n-1> WHERE userid IN (SELECT userid FROM r<n-1> GROUP BY userid HAVING count(brand_cd) >= 5)
),
r<n> AS MATERIALIZED (
  SELECT * FROM u<n> WHERE brand_cd IS NULL
     OR brand_cd IN (SELECT brand_cd FROM u<n> WHERE brand_cd IS NOT NULL GROUP BY brand_cd HAVING count(*) >= 20)
)
