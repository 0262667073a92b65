-- Region names that no alias or canonical name equals, with the regions at most two typing slips away.
WITH known AS (
    SELECT DISTINCT spelling, upper(trim(regexp_replace(canonical, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS region
    FROM (SELECT upper(trim(regexp_replace(unnest([alias, canonical]), '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS spelling, canonical FROM region_aliases)
), written AS (
    SELECT region AS name FROM gross_enrolment UNION ALL SELECT region FROM net_enrolment
    UNION ALL SELECT region FROM primary_schools UNION ALL SELECT region FROM junior_schools
    UNION ALL SELECT region FROM primary_labs UNION ALL SELECT region FROM region_yearbook
    UNION ALL SELECT _c1 FROM junior_labs WHERE TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) IS NOT NULL
), unknown AS (
    SELECT name, count(*) AS rows
    FROM (SELECT upper(trim(regexp_replace(name, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS name FROM written)
    WHERE name <> '' AND name NOT IN (SELECT spelling FROM known) GROUP BY name
), near AS (
    SELECT name, region, min(levenshtein(name, spelling)) AS distance
    FROM unknown JOIN known ON abs(length(name) - length(spelling)) <= 2 AND levenshtein(name, spelling) <= 2
    GROUP BY name, region
    QUALIFY distance = min(distance) OVER (PARTITION BY name)
)
SELECT name, region AS suggestion, distance::INTEGER AS distance, rows FROM unknown LEFT JOIN near USING (name)
