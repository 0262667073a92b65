-- School extract keys occurring in more than one row.
SELECT 'primary_schools' AS source, region, count(*)::BIGINT AS "rows",
       count(DISTINCT (region, schools_sd, teachers_sd, pupils_sd))::BIGINT AS distinct_rows
FROM primary_schools WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1
UNION ALL
SELECT 'junior_schools', region, count(*)::BIGINT,
       count(DISTINCT (region, schools_smp, teachers_smp, pupils_smp))::BIGINT
FROM junior_schools WHERE region IS NOT NULL GROUP BY region HAVING count(*) > 1
