-- Gold: silver with six ratios, dividing first and scaling second; NULL for a zero divisor.
SELECT s.*,
       s.teachers_sd::DOUBLE / nullif(s.pupils_sd, 0) * 1000 AS teachers_sd_per_1000_pupils,
       s.teachers_smp::DOUBLE / nullif(s.pupils_smp, 0) * 1000 AS teachers_smp_per_1000_pupils,
       s.lab_sd::DOUBLE / nullif(s.schools_sd, 0) * 100 AS labs_sd_per_100_schools,
       s.lab_smp::DOUBLE / nullif(s.schools_smp, 0) * 100 AS labs_smp_per_100_schools,
       s.pupils_sd::DOUBLE / nullif(s.schools_sd, 0) AS pupils_sd_per_school,
       s.pupils_smp::DOUBLE / nullif(s.schools_smp, 0) AS pupils_smp_per_school
FROM ({silver_rows}) s
