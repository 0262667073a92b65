-- Normalized enrolment keys coming from more than one row.
SELECT source, key, count(*)::BIGINT AS "rows", count(DISTINCT region)::BIGINT AS spellings FROM (
    SELECT 'gross_enrolment' AS source, region, upper(trim(region, ' ')) AS key FROM gross_enrolment
    UNION ALL
    SELECT 'net_enrolment', region, upper(trim(region, ' ')) FROM net_enrolment
) s WHERE region IS NOT NULL
GROUP BY source, key HAVING count(*) > 1
