-- Gold rows whose ten features are all present.
SELECT * FROM ({gold_rows}) g
WHERE apk_sd IS NOT NULL AND NOT isnan(apk_sd) AND apk_smp IS NOT NULL AND NOT isnan(apk_smp)
  AND apm_sd IS NOT NULL AND NOT isnan(apm_sd) AND apm_smp IS NOT NULL AND NOT isnan(apm_smp)
  AND teachers_sd_per_1000_pupils IS NOT NULL AND NOT isnan(teachers_sd_per_1000_pupils)
  AND teachers_smp_per_1000_pupils IS NOT NULL AND NOT isnan(teachers_smp_per_1000_pupils)
  AND labs_sd_per_100_schools IS NOT NULL AND NOT isnan(labs_sd_per_100_schools)
  AND labs_smp_per_100_schools IS NOT NULL AND NOT isnan(labs_smp_per_100_schools)
  AND pupils_sd_per_school IS NOT NULL AND NOT isnan(pupils_sd_per_school)
  AND pupils_smp_per_school IS NOT NULL AND NOT isnan(pupils_smp_per_school)
