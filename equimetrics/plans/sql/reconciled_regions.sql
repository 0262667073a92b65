-- One row per canonical region: agreed measures, laboratories without repeats or superseded reports, ratios, conflicts.
WITH canonical AS (
    SELECT DISTINCT upper(trim(regexp_replace(canonical, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS region FROM region_aliases
), names AS (
    SELECT name, min(region) AS region FROM (
        SELECT region AS name, region FROM canonical
        UNION ALL
        SELECT upper(trim(regexp_replace(alias, '[ \t\x{00A0}]+', ' ', 'g'), ' ')),
               upper(trim(regexp_replace(canonical, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) FROM region_aliases
    ) GROUP BY name HAVING count(DISTINCT region) = 1
), measures AS (
    SELECT upper(trim(regexp_replace(region, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS region, measure, any_value(value) AS value, count(DISTINCT value) AS n
    FROM (
        SELECT region, unnest(['apk_sd', 'apk_smp']) AS measure, unnest([apk_sd, apk_smp]) AS value FROM gross_enrolment
        UNION ALL
        SELECT region, unnest(['apm_sd', 'apm_smp']), unnest([apm_sd, apm_smp]) FROM net_enrolment
        UNION ALL
        SELECT region, unnest(['schools_sd', 'teachers_sd', 'pupils_sd']), unnest([schools_sd, teachers_sd, pupils_sd])::DOUBLE FROM primary_schools
        UNION ALL
        SELECT region, unnest(['schools_smp', 'teachers_smp', 'pupils_smp']), unnest([schools_smp, teachers_smp, pupils_smp])::DOUBLE FROM junior_schools
    ) GROUP BY 1, 2
), agreed AS (
    SELECT region, count(*) FILTER (n > 1) AS conflicts,
           max(value) FILTER (n = 1 AND measure = 'apk_sd') AS apk_sd, max(value) FILTER (n = 1 AND measure = 'apk_smp') AS apk_smp,
           max(value) FILTER (n = 1 AND measure = 'apm_sd') AS apm_sd, max(value) FILTER (n = 1 AND measure = 'apm_smp') AS apm_smp,
           max(value) FILTER (n = 1 AND measure = 'schools_sd') AS schools_sd, max(value) FILTER (n = 1 AND measure = 'teachers_sd') AS teachers_sd,
           max(value) FILTER (n = 1 AND measure = 'pupils_sd') AS pupils_sd, max(value) FILTER (n = 1 AND measure = 'schools_smp') AS schools_smp,
           max(value) FILTER (n = 1 AND measure = 'teachers_smp') AS teachers_smp, max(value) FILTER (n = 1 AND measure = 'pupils_smp') AS pupils_smp
    FROM measures GROUP BY region
), latest AS (
    SELECT * FROM primary_labs
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC NULLS LAST, region DESC NULLS LAST,
                               status_sekolah DESC NULLS LAST, total DESC NULLS LAST) = 1
), lab_sd AS (
    SELECT n.region, sum(total) AS lab_sd
    FROM latest l JOIN names n ON n.name = upper(trim(regexp_replace(l.region, '[ \t\x{00A0}]+', ' ', 'g'), ' '))
    WHERE status_sekolah <> 'Negeri dan Swasta' GROUP BY 1
), lab_smp AS (
    SELECT n.region, sum(TRY_CAST(nullif(regexp_extract(_c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE)) AS lab_smp
    FROM (SELECT DISTINCT * REPLACE (upper(trim(regexp_replace(_c1, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS _c1) FROM junior_labs) j
    JOIN names n ON n.name = j._c1
    WHERE TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) = 2024 AND _c5 <> 'Negeri dan Swasta'
    GROUP BY 1
)
SELECT c.region, apk_sd, apk_smp, apm_sd, apm_smp,
       schools_sd::INTEGER AS schools_sd, teachers_sd::INTEGER AS teachers_sd, pupils_sd::INTEGER AS pupils_sd,
       schools_smp::INTEGER AS schools_smp, teachers_smp::INTEGER AS teachers_smp, pupils_smp::INTEGER AS pupils_smp,
       lab_sd::BIGINT AS lab_sd, lab_smp,
       teachers_sd / nullif(pupils_sd, 0) * 1000 AS teachers_sd_per_1000_pupils,
       teachers_smp / nullif(pupils_smp, 0) * 1000 AS teachers_smp_per_1000_pupils,
       lab_sd::DOUBLE / nullif(schools_sd, 0) * 100 AS labs_sd_per_100_schools,
       lab_smp / nullif(schools_smp, 0) * 100 AS labs_smp_per_100_schools,
       pupils_sd / nullif(schools_sd, 0) AS pupils_sd_per_school,
       pupils_smp / nullif(schools_smp, 0) AS pupils_smp_per_school,
       coalesce(conflicts, 0)::INTEGER AS conflicts
FROM canonical c LEFT JOIN agreed USING (region) LEFT JOIN lab_sd USING (region) LEFT JOIN lab_smp USING (region)
