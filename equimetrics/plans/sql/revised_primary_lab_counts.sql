-- Primary laboratories per region and year as known on 1 July of the following year, and as known now.
WITH early AS (
  SELECT * FROM primary_labs WHERE reported_at < make_timestamp(year + 1, 7, 1, 0, 0, 0)
  QUALIFY row_number() OVER (PARTITION BY report_id, year ORDER BY reported_at DESC) = 1
), latest AS (
  SELECT * FROM primary_labs
  QUALIFY row_number() OVER (PARTITION BY report_id, year ORDER BY reported_at DESC NULLS LAST) = 1
), counted AS (
  SELECT region, year, status_sekolah, coalesce(total, 0) AS published, 0 AS current FROM early
  UNION ALL
  SELECT region, year, status_sekolah, 0, coalesce(total, 0) FROM latest
)
SELECT coalesce(a.canonical, c.region) AS region, c.year, sum(published)::BIGINT AS published,
       sum(current)::BIGINT AS current, (sum(current) - sum(published))::BIGINT AS change
FROM counted c LEFT JOIN region_aliases a ON c.region = a.alias
WHERE status_sekolah <> 'Negeri dan Swasta'
GROUP BY 1, 2
