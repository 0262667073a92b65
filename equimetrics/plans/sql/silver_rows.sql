-- Silver: one row per region key present in all six sources.
WITH gross AS (
    SELECT upper(trim(region, ' ')) AS region, apk_sd, apk_smp FROM gross_enrolment
), net AS (
    SELECT upper(trim(region, ' ')) AS region, apm_sd, apm_smp FROM net_enrolment
), lab_sd AS (
    SELECT coalesce(a.canonical, p.region) AS region, CAST(sum(p.total) AS BIGINT) AS lab_sd
    FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
    WHERE p.status_sekolah IS NOT NULL AND p.status_sekolah <> 'Negeri dan Swasta'
    GROUP BY 1
), lab_smp AS (
    SELECT coalesce(a.canonical, j._c1) AS region,
           sum(TRY_CAST(nullif(regexp_extract(j._c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)) AS lab_smp
    FROM junior_labs j LEFT JOIN region_aliases a ON j._c1 = a.alias
    WHERE TRY_CAST(nullif(regexp_extract(j._c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024
      AND j._c5 IS NOT NULL AND j._c5 <> 'Negeri dan Swasta'
    GROUP BY 1
)
SELECT g.region, g.apk_sd, g.apk_smp, n.apm_sd, n.apm_smp,
       ps.schools_sd, ps.teachers_sd, ps.pupils_sd,
       js.schools_smp, js.teachers_smp, js.pupils_smp,
       l1.lab_sd, l2.lab_smp
FROM gross g
JOIN net n ON n.region = g.region
JOIN primary_schools ps ON ps.region = g.region
JOIN junior_schools js ON js.region = g.region
JOIN lab_sd l1 ON l1.region = g.region
JOIN lab_smp l2 ON l2.region = g.region
