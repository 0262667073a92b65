-- One row per canonical region and year: agreed yearbook measures, that year's laboratories, and the ratios.
WITH canonical AS (
    SELECT DISTINCT upper(trim(regexp_replace(canonical, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS region FROM region_aliases
), names AS (
    SELECT name, min(region) AS region FROM (
        SELECT region AS name, region FROM canonical
        UNION ALL
        SELECT upper(trim(regexp_replace(alias, '[ \t\x{00A0}]+', ' ', 'g'), ' ')),
               upper(trim(regexp_replace(canonical, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) FROM region_aliases
    ) GROUP BY name HAVING count(DISTINCT region) = 1
), junior AS (
    SELECT DISTINCT * REPLACE (upper(trim(regexp_replace(_c1, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS _c1),
           TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) AS year FROM junior_labs
), years AS (
    SELECT year FROM region_yearbook UNION SELECT year FROM primary_labs UNION SELECT year FROM junior WHERE year IS NOT NULL
), measures AS (
    SELECT upper(trim(regexp_replace(region, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS region, year,
           CASE WHEN count(DISTINCT apk_sd) = 1 THEN min(apk_sd) END AS apk_sd,
           CASE WHEN count(DISTINCT apk_smp) = 1 THEN min(apk_smp) END AS apk_smp,
           CASE WHEN count(DISTINCT apm_sd) = 1 THEN min(apm_sd) END AS apm_sd,
           CASE WHEN count(DISTINCT apm_smp) = 1 THEN min(apm_smp) END AS apm_smp,
           CASE WHEN count(DISTINCT schools_sd) = 1 THEN min(schools_sd) END AS schools_sd,
           CASE WHEN count(DISTINCT teachers_sd) = 1 THEN min(teachers_sd) END AS teachers_sd,
           CASE WHEN count(DISTINCT pupils_sd) = 1 THEN min(pupils_sd) END AS pupils_sd,
           CASE WHEN count(DISTINCT schools_smp) = 1 THEN min(schools_smp) END AS schools_smp,
           CASE WHEN count(DISTINCT teachers_smp) = 1 THEN min(teachers_smp) END AS teachers_smp,
           CASE WHEN count(DISTINCT pupils_smp) = 1 THEN min(pupils_smp) END AS pupils_smp
    FROM region_yearbook GROUP BY 1, 2
), latest AS (
    SELECT * FROM primary_labs
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1
), lab_sd AS (
    SELECT n.region, year, sum(total) AS lab_sd
    FROM latest l JOIN names n ON n.name = upper(trim(regexp_replace(l.region, '[ \t\x{00A0}]+', ' ', 'g'), ' '))
    WHERE status_sekolah <> 'Negeri dan Swasta' GROUP BY 1, 2
), lab_smp AS (
    SELECT n.region, year, sum(TRY_CAST(nullif(regexp_extract(_c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)) AS lab_smp
    FROM junior j JOIN names n ON n.name = j._c1 WHERE _c5 <> 'Negeri dan Swasta' GROUP BY 1, 2
)
SELECT region, year::INTEGER AS year, apk_sd, apk_smp, apm_sd, apm_smp, schools_sd, teachers_sd, pupils_sd, schools_smp, teachers_smp, pupils_smp,
       lab_sd::BIGINT AS lab_sd, lab_smp,
       teachers_sd::DOUBLE / nullif(pupils_sd, 0) * 1000 AS teachers_sd_per_1000_pupils,
       teachers_smp::DOUBLE / nullif(pupils_smp, 0) * 1000 AS teachers_smp_per_1000_pupils,
       lab_sd::DOUBLE / nullif(schools_sd, 0) * 100 AS labs_sd_per_100_schools,
       lab_smp / nullif(schools_smp, 0) * 100 AS labs_smp_per_100_schools,
       pupils_sd::DOUBLE / nullif(schools_sd, 0) AS pupils_sd_per_school,
       pupils_smp::DOUBLE / nullif(schools_smp, 0) AS pupils_smp_per_school
FROM canonical CROSS JOIN years
LEFT JOIN measures USING (region, year) LEFT JOIN lab_sd USING (region, year) LEFT JOIN lab_smp USING (region, year)
