-- Lab spellings not covered by the alias table, with their row counts.
SELECT source, spelling, count(*)::BIGINT AS "rows" FROM (
    SELECT 'primary_labs' AS source, region AS spelling FROM primary_labs
    UNION ALL
    SELECT 'junior_labs', _c1 FROM junior_labs
    WHERE TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) IS NOT NULL
) s
WHERE spelling IS NOT NULL AND spelling NOT IN (SELECT alias FROM region_aliases)
GROUP BY source, spelling
