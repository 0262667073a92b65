-- Laboratories per 100 schools for both levels.
SELECT p.region,
       l1.lab_sd::DOUBLE / nullif(p.schools_sd, 0) * 100 AS labs_sd_per_100_schools,
       l2.lab_smp::DOUBLE / nullif(j.schools_smp, 0) * 100 AS labs_smp_per_100_schools
FROM primary_schools p
JOIN junior_schools j ON j.region = p.region
JOIN ({lab_sd_by_region}) l1 ON l1.region = p.region
JOIN ({lab_smp_by_region}) l2 ON l2.region = p.region
