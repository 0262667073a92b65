-- Laboratories per canonical region, level and school status.
SELECT coalesce(a.canonical, p.region) AS region, 'SD' AS level, p.status_sekolah AS status, sum(p.total)::DOUBLE AS labs
FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
WHERE p.status_sekolah IS NOT NULL AND p.status_sekolah <> 'Negeri dan Swasta'
GROUP BY 1, 2, 3
UNION ALL
SELECT coalesce(a.canonical, j._c1), 'SMP', j._c5,
       sum(TRY_CAST(nullif(regexp_extract(j._c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE))
FROM junior_labs j LEFT JOIN region_aliases a ON j._c1 = a.alias
WHERE TRY_CAST(nullif(regexp_extract(j._c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024
  AND j._c5 IS NOT NULL AND j._c5 <> 'Negeri dan Swasta'
GROUP BY 1, 2, 3
