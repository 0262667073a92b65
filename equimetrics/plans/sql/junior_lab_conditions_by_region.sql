-- Junior laboratories in good and damaged condition per canonical region, 2024.
WITH rows AS (
    SELECT coalesce(a.canonical, j._c1) AS region,
           TRY_CAST(nullif(regexp_extract(j._c6, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) AS good,
           TRY_CAST(nullif(regexp_extract(j._c10, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) AS damaged
    FROM junior_labs j LEFT JOIN region_aliases a ON j._c1 = a.alias
    WHERE TRY_CAST(nullif(regexp_extract(j._c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024
      AND j._c5 IS NOT NULL AND j._c5 <> 'Negeri dan Swasta'
)
SELECT region, sum(good) AS good, sum(damaged) AS damaged,
       sum(damaged) / nullif(sum(good) + sum(damaged), 0) AS damaged_share
FROM rows GROUP BY region
