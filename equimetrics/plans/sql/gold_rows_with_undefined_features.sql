-- Gold rows with a NULL feature, which features, and whether a zero divisor is involved.
SELECT region,
       list_filter([
           CASE WHEN apk_sd IS NULL THEN 'apk_sd' END, CASE WHEN apk_smp IS NULL THEN 'apk_smp' END,
           CASE WHEN apm_sd IS NULL THEN 'apm_sd' END, CASE WHEN apm_smp IS NULL THEN 'apm_smp' END,
           CASE WHEN teachers_sd_per_1000_pupils IS NULL THEN 'teachers_sd_per_1000_pupils' END,
           CASE WHEN teachers_smp_per_1000_pupils IS NULL THEN 'teachers_smp_per_1000_pupils' END,
           CASE WHEN labs_sd_per_100_schools IS NULL THEN 'labs_sd_per_100_schools' END,
           CASE WHEN labs_smp_per_100_schools IS NULL THEN 'labs_smp_per_100_schools' END,
           CASE WHEN pupils_sd_per_school IS NULL THEN 'pupils_sd_per_school' END,
           CASE WHEN pupils_smp_per_school IS NULL THEN 'pupils_smp_per_school' END
       ], lambda x: x IS NOT NULL) AS missing,
       coalesce(pupils_sd = 0, false) OR coalesce(pupils_smp = 0, false)
           OR coalesce(schools_sd = 0, false) OR coalesce(schools_smp = 0, false) AS reason_zero_divisor
FROM ({gold_rows}) g
WHERE apk_sd IS NULL OR apk_smp IS NULL OR apm_sd IS NULL OR apm_smp IS NULL
   OR teachers_sd_per_1000_pupils IS NULL OR teachers_smp_per_1000_pupils IS NULL
   OR labs_sd_per_100_schools IS NULL OR labs_smp_per_100_schools IS NULL
   OR pupils_sd_per_school IS NULL OR pupils_smp_per_school IS NULL
