-- The ten regions nearest to each region in the z-scores of all ten features, found by comparing all pairs.
WITH complete AS (
    SELECT * FROM ({reconciled_regions})
    WHERE isfinite(apk_sd) AND isfinite(apk_smp) AND isfinite(apm_sd) AND isfinite(apm_smp) AND isfinite(teachers_sd_per_1000_pupils)
      AND isfinite(teachers_smp_per_1000_pupils) AND isfinite(labs_sd_per_100_schools) AND isfinite(labs_smp_per_100_schools) AND isfinite(pupils_sd_per_school) AND isfinite(pupils_smp_per_school)
), scored AS (
    SELECT region,
           coalesce((apk_sd - avg(apk_sd) OVER ()) / nullif(stddev_samp(apk_sd) OVER (), 0), 0) AS apk_sd,
           coalesce((apk_smp - avg(apk_smp) OVER ()) / nullif(stddev_samp(apk_smp) OVER (), 0), 0) AS apk_smp,
           coalesce((apm_sd - avg(apm_sd) OVER ()) / nullif(stddev_samp(apm_sd) OVER (), 0), 0) AS apm_sd,
           coalesce((apm_smp - avg(apm_smp) OVER ()) / nullif(stddev_samp(apm_smp) OVER (), 0), 0) AS apm_smp,
           coalesce((teachers_sd_per_1000_pupils - avg(teachers_sd_per_1000_pupils) OVER ()) / nullif(stddev_samp(teachers_sd_per_1000_pupils) OVER (), 0), 0) AS teachers_sd_per_1000_pupils,
           coalesce((teachers_smp_per_1000_pupils - avg(teachers_smp_per_1000_pupils) OVER ()) / nullif(stddev_samp(teachers_smp_per_1000_pupils) OVER (), 0), 0) AS teachers_smp_per_1000_pupils,
           coalesce((labs_sd_per_100_schools - avg(labs_sd_per_100_schools) OVER ()) / nullif(stddev_samp(labs_sd_per_100_schools) OVER (), 0), 0) AS labs_sd_per_100_schools,
           coalesce((labs_smp_per_100_schools - avg(labs_smp_per_100_schools) OVER ()) / nullif(stddev_samp(labs_smp_per_100_schools) OVER (), 0), 0) AS labs_smp_per_100_schools,
           coalesce((pupils_sd_per_school - avg(pupils_sd_per_school) OVER ()) / nullif(stddev_samp(pupils_sd_per_school) OVER (), 0), 0) AS pupils_sd_per_school,
           coalesce((pupils_smp_per_school - avg(pupils_smp_per_school) OVER ()) / nullif(stddev_samp(pupils_smp_per_school) OVER (), 0), 0) AS pupils_smp_per_school
    FROM complete
), pairs AS (
    SELECT a.region, b.region AS peer,
           sqrt((a.apk_sd - b.apk_sd) ** 2
              + (a.apk_smp - b.apk_smp) ** 2
              + (a.apm_sd - b.apm_sd) ** 2
              + (a.apm_smp - b.apm_smp) ** 2
              + (a.teachers_sd_per_1000_pupils - b.teachers_sd_per_1000_pupils) ** 2
              + (a.teachers_smp_per_1000_pupils - b.teachers_smp_per_1000_pupils) ** 2
              + (a.labs_sd_per_100_schools - b.labs_sd_per_100_schools) ** 2
              + (a.labs_smp_per_100_schools - b.labs_smp_per_100_schools) ** 2
              + (a.pupils_sd_per_school - b.pupils_sd_per_school) ** 2
              + (a.pupils_smp_per_school - b.pupils_smp_per_school) ** 2) AS distance
    FROM scored a JOIN scored b ON a.region <> b.region
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY distance, peer))::INTEGER AS rank, peer, distance
FROM pairs QUALIFY rank <= 10
