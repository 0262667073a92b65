-- Gold features with missing values replaced by the feature mean over present values.
WITH g AS ({gold_rows}),
m AS (
    SELECT avg(apk_sd) FILTER (WHERE NOT isnan(apk_sd)) AS apk_sd, avg(apk_smp) FILTER (WHERE NOT isnan(apk_smp)) AS apk_smp,
           avg(apm_sd) FILTER (WHERE NOT isnan(apm_sd)) AS apm_sd, avg(apm_smp) FILTER (WHERE NOT isnan(apm_smp)) AS apm_smp,
           avg(teachers_sd_per_1000_pupils) AS t1, avg(teachers_smp_per_1000_pupils) AS t2,
           avg(labs_sd_per_100_schools) AS l1, avg(labs_smp_per_100_schools) AS l2,
           avg(pupils_sd_per_school) AS p1, avg(pupils_smp_per_school) AS p2
    FROM g
)
SELECT g.region,
       CASE WHEN g.apk_sd IS NULL OR isnan(g.apk_sd) THEN m.apk_sd ELSE g.apk_sd END AS apk_sd,
       CASE WHEN g.apk_smp IS NULL OR isnan(g.apk_smp) THEN m.apk_smp ELSE g.apk_smp END AS apk_smp,
       CASE WHEN g.apm_sd IS NULL OR isnan(g.apm_sd) THEN m.apm_sd ELSE g.apm_sd END AS apm_sd,
       CASE WHEN g.apm_smp IS NULL OR isnan(g.apm_smp) THEN m.apm_smp ELSE g.apm_smp END AS apm_smp,
       coalesce(g.teachers_sd_per_1000_pupils, m.t1) AS teachers_sd_per_1000_pupils,
       coalesce(g.teachers_smp_per_1000_pupils, m.t2) AS teachers_smp_per_1000_pupils,
       coalesce(g.labs_sd_per_100_schools, m.l1) AS labs_sd_per_100_schools,
       coalesce(g.labs_smp_per_100_schools, m.l2) AS labs_smp_per_100_schools,
       coalesce(g.pupils_sd_per_school, m.p1) AS pupils_sd_per_school,
       coalesce(g.pupils_smp_per_school, m.p2) AS pupils_smp_per_school
FROM g, m
