-- Count, mean, deviation, extremes and coefficient of variation of each feature over gold.
WITH long AS (
    UNPIVOT (SELECT apk_sd, apk_smp, apm_sd, apm_smp, teachers_sd_per_1000_pupils, teachers_smp_per_1000_pupils,
                    labs_sd_per_100_schools, labs_smp_per_100_schools, pupils_sd_per_school, pupils_smp_per_school
             FROM ({gold_rows}) g)
    ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max,
       CASE WHEN avg(value) <> 0 THEN stddev_samp(value) / avg(value) END AS cv
FROM long GROUP BY feature
