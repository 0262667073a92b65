-- Per region: regencies with and without a readable total, their laboratories, and the Gini index from all pairs.
WITH regencies AS (
  SELECT coalesce(a.canonical, j._c1) AS region, j._c4,
         sum(TRY_CAST(nullif(regexp_extract(j._c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)) AS labs
  FROM (SELECT DISTINCT * FROM junior_labs) j LEFT JOIN region_aliases a ON j._c1 = a.alias
  WHERE TRY_CAST(nullif(regexp_extract(j._c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024
    AND j._c5 <> 'Negeri dan Swasta' AND j._c1 IS NOT NULL AND j._c4 IS NOT NULL
  GROUP BY 1, 2
), pairs AS (
  SELECT x.region, sum(abs(x.labs - y.labs)) AS differences FROM regencies x JOIN regencies y ON x.region = y.region GROUP BY 1
)
SELECT region, count(labs) AS regencies, count(*) - count(labs) AS withheld, count(*) FILTER (labs = 0) AS without_labs,
       sum(labs) AS labs, any_value(differences) / nullif(2 * count(labs) * sum(labs), 0) AS gini
FROM regencies JOIN pairs USING (region)
GROUP BY region
