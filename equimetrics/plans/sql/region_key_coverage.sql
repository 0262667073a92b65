-- Keys missing from at least one of the six sources, with where each occurs.
WITH keys AS (
    SELECT DISTINCT upper(trim(region, ' ')) AS region, 1 AS src FROM gross_enrolment
    UNION ALL SELECT DISTINCT upper(trim(region, ' ')), 2 FROM net_enrolment
    UNION ALL SELECT DISTINCT region, 3 FROM primary_schools
    UNION ALL SELECT DISTINCT region, 4 FROM junior_schools
    UNION ALL SELECT DISTINCT region, 5 FROM ({lab_sd_by_region}) l1
    UNION ALL SELECT DISTINCT region, 6 FROM ({lab_smp_by_region}) l2
), flags AS (
    SELECT region,
           bool_or(src = 1) AS in_gross, bool_or(src = 2) AS in_net,
           bool_or(src = 3) AS in_primary_schools, bool_or(src = 4) AS in_junior_schools,
           bool_or(src = 5) AS in_primary_labs, bool_or(src = 6) AS in_junior_labs
    FROM keys WHERE region IS NOT NULL GROUP BY region
)
SELECT * FROM flags
WHERE NOT (in_gross AND in_net AND in_primary_schools AND in_junior_schools AND in_primary_labs AND in_junior_labs)
