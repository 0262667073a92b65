-- Gold reduced to the region and four ratios.
SELECT region, teachers_sd_per_1000_pupils, teachers_smp_per_1000_pupils, labs_sd_per_100_schools, labs_smp_per_100_schools
FROM ({gold_rows}) g
