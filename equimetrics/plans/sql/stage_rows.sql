-- Rows output by the silver, gold and clustering-input stages.
WITH gold AS ({gold_rows})
SELECT 'silver' AS stage, count(*)::BIGINT AS "rows" FROM ({silver_rows}) s
UNION ALL SELECT 'gold', count(*)::BIGINT FROM gold
UNION ALL SELECT 'clustered', count(*)::BIGINT FROM gold
WHERE isfinite(apk_sd) AND isfinite(apk_smp) AND isfinite(apm_sd) AND isfinite(apm_smp)
  AND isfinite(teachers_sd_per_1000_pupils) AND isfinite(teachers_smp_per_1000_pupils)
  AND isfinite(labs_sd_per_100_schools) AND isfinite(labs_smp_per_100_schools)
  AND isfinite(pupils_sd_per_school) AND isfinite(pupils_smp_per_school)
