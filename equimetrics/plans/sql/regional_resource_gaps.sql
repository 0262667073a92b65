-- Teachers and laboratories that each region lacks to the national average, and its share of the gap.
WITH resources AS (
    SELECT region, unnest(['SD', 'SD', 'SMP', 'SMP']) AS level, unnest(['teachers', 'labs', 'teachers', 'labs']) AS resource,
           unnest([teachers_sd::DOUBLE, lab_sd::DOUBLE, teachers_smp::DOUBLE, lab_smp]) AS actual,
           unnest([pupils_sd, schools_sd, pupils_smp, schools_smp])::DOUBLE AS base
    FROM ({reconciled_regions})
), needs AS (
    SELECT *, sum(actual) OVER kind / nullif(sum(base) OVER kind, 0) * base AS needed
    FROM resources WHERE actual IS NOT NULL AND base IS NOT NULL WINDOW kind AS (PARTITION BY level, resource)
), gaps AS (
    SELECT *, CASE WHEN needed > actual THEN needed - actual WHEN needed IS NOT NULL THEN 0 END AS shortfall FROM needs
)
SELECT region, level, resource, actual, needed, shortfall,
       shortfall / nullif(sum(shortfall) OVER (PARTITION BY level, resource), 0) AS share
FROM gaps
