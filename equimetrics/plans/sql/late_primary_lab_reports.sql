-- Report rows per year and region, and those received from 1 July of the following year on.
WITH mapped AS (
  SELECT p.year, coalesce(a.canonical, p.region) AS region,
         coalesce(p.reported_at >= make_timestamp(p.year + 1, 7, 1, 0, 0, 0), false) AS late
  FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
), years AS (
  SELECT year, count(*) AS year_rows, count(*) FILTER (late) AS year_late_rows FROM mapped GROUP BY year
), regions AS (
  SELECT year, region, count(*) AS report_rows, count(*) FILTER (late) AS late_rows FROM mapped GROUP BY year, region
)
SELECT r.year, r.region, report_rows, late_rows, late_rows / report_rows AS late_share, year_rows, year_late_rows
FROM regions r JOIN years y ON r.year IS NOT DISTINCT FROM y.year
