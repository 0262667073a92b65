-- Teachers per 1,000 pupils for every pair of school rows with equal region.
SELECT p.region,
       p.teachers_sd::DOUBLE / nullif(p.pupils_sd, 0) * 1000 AS teachers_sd_per_1000_pupils,
       j.teachers_smp::DOUBLE / nullif(j.pupils_smp, 0) * 1000 AS teachers_smp_per_1000_pupils
FROM primary_schools p JOIN junior_schools j ON p.region = j.region
