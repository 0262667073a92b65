-- The first ten preview rows in region order.
SELECT * FROM ({gold_preview_rows}) p
ORDER BY region NULLS FIRST, teachers_sd_per_1000_pupils NULLS FIRST, teachers_smp_per_1000_pupils NULLS FIRST,
         labs_sd_per_100_schools NULLS FIRST, labs_smp_per_100_schools NULLS FIRST
LIMIT 10
