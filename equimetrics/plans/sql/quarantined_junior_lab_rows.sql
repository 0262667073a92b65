-- Unusable junior lab export rows with the first reason that applies.
SELECT * FROM (
    SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11,
           CASE
               WHEN TRY_CAST(nullif(regexp_extract(_c0, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) IS NULL THEN 'not_data'
               WHEN _c5 IS NULL THEN 'no_status'
               WHEN TRY_CAST(nullif(regexp_extract(_c11, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1), '') AS DOUBLE) IS NULL THEN 'bad_total'
           END AS reason
    FROM junior_labs
) WHERE reason IS NOT NULL
