-- Pupils per school for every pair of school rows with equal region.
SELECT p.region,
       p.pupils_sd::DOUBLE / nullif(p.schools_sd, 0) AS pupils_sd_per_school,
       j.pupils_smp::DOUBLE / nullif(j.schools_smp, 0) AS pupils_smp_per_school
FROM primary_schools p JOIN junior_schools j ON p.region = j.region
