-- Junior laboratories per canonical region for period 2024.
SELECT coalesce(a.canonical, j._c1) AS region,
       sum(TRY_CAST(nullif(regexp_extract(j._c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)) AS lab_smp
FROM junior_labs j LEFT JOIN region_aliases a ON j._c1 = a.alias
WHERE TRY_CAST(nullif(regexp_extract(j._c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024
  AND j._c5 IS NOT NULL AND j._c5 <> 'Negeri dan Swasta'
GROUP BY 1
