-- The four region-level sources joined on their raw region text.
SELECT g.region, g.apk_sd, g.apk_smp, n.apm_sd, n.apm_smp,
       ps.schools_sd, ps.teachers_sd, ps.pupils_sd, js.schools_smp, js.teachers_smp, js.pupils_smp
FROM gross_enrolment g
JOIN net_enrolment n ON n.region = g.region
JOIN primary_schools ps ON ps.region = g.region
JOIN junior_schools js ON js.region = g.region
