-- Theil index and mean log deviation of each feature across gold rows.
WITH long AS (
    UNPIVOT (SELECT apk_sd, apk_smp, apm_sd, apm_smp, teachers_sd_per_1000_pupils, teachers_smp_per_1000_pupils,
                    labs_sd_per_100_schools, labs_smp_per_100_schools, pupils_sd_per_school, pupils_smp_per_school
             FROM ({gold_rows}) g)
    ON COLUMNS(*) INTO NAME feature VALUE x
), v AS (
    SELECT feature, x FROM long WHERE x IS NOT NULL AND NOT isnan(x)
), m AS (
    SELECT feature, count(*)::BIGINT AS n, avg(x) AS mean,
           count_if(x < 0) AS neg, count_if(x <= 0) AS nonpos
    FROM v GROUP BY feature
)
SELECT m.feature, m.n, m.mean,
       CASE WHEN m.neg = 0 AND m.mean > 0
            THEN avg(CASE WHEN v.x > 0 THEN (v.x / m.mean) * ln(v.x / m.mean) ELSE 0 END) END AS theil,
       CASE WHEN m.nonpos = 0 THEN avg(ln(m.mean / v.x)) END AS mld
FROM m JOIN v ON v.feature = m.feature
GROUP BY m.feature, m.n, m.mean, m.neg, m.nonpos
