-- The twenty regions with the most junior lab data rows.
WITH data AS (
    SELECT _c1 AS region FROM junior_labs
    WHERE TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) IS NOT NULL
), counts AS (
    SELECT region, count(*)::BIGINT AS "rows" FROM data GROUP BY region
)
SELECT (row_number() OVER (ORDER BY "rows" DESC, region ASC NULLS FIRST))::INTEGER AS rank, region, "rows",
       "rows"::DOUBLE / (SELECT count(*) FROM data) AS share
FROM counts ORDER BY "rows" DESC, region ASC NULLS FIRST LIMIT 20
