-- Missing values (NULL, or NaN for doubles) per column of the four region-level sources.
WITH counts AS (
    SELECT 'gross_enrolment' AS source, 'region' AS "column", count(*) AS "rows", count_if(region IS NULL) AS missing FROM gross_enrolment
    UNION ALL SELECT 'gross_enrolment', 'apk_sd', count(*), count_if(apk_sd IS NULL OR isnan(apk_sd)) FROM gross_enrolment
    UNION ALL SELECT 'gross_enrolment', 'apk_smp', count(*), count_if(apk_smp IS NULL OR isnan(apk_smp)) FROM gross_enrolment
    UNION ALL SELECT 'net_enrolment', 'region', count(*), count_if(region IS NULL) FROM net_enrolment
    UNION ALL SELECT 'net_enrolment', 'apm_sd', count(*), count_if(apm_sd IS NULL OR isnan(apm_sd)) FROM net_enrolment
    UNION ALL SELECT 'net_enrolment', 'apm_smp', count(*), count_if(apm_smp IS NULL OR isnan(apm_smp)) FROM net_enrolment
    UNION ALL SELECT 'primary_schools', 'region', count(*), count_if(region IS NULL) FROM primary_schools
    UNION ALL SELECT 'primary_schools', 'schools_sd', count(*), count_if(schools_sd IS NULL) FROM primary_schools
    UNION ALL SELECT 'primary_schools', 'teachers_sd', count(*), count_if(teachers_sd IS NULL) FROM primary_schools
    UNION ALL SELECT 'primary_schools', 'pupils_sd', count(*), count_if(pupils_sd IS NULL) FROM primary_schools
    UNION ALL SELECT 'junior_schools', 'region', count(*), count_if(region IS NULL) FROM junior_schools
    UNION ALL SELECT 'junior_schools', 'schools_smp', count(*), count_if(schools_smp IS NULL) FROM junior_schools
    UNION ALL SELECT 'junior_schools', 'teachers_smp', count(*), count_if(teachers_smp IS NULL) FROM junior_schools
    UNION ALL SELECT 'junior_schools', 'pupils_smp', count(*), count_if(pupils_smp IS NULL) FROM junior_schools
)
SELECT source, "column", "rows"::BIGINT AS "rows", missing::BIGINT AS missing,
       missing::DOUBLE / nullif("rows", 0) AS share
FROM counts
