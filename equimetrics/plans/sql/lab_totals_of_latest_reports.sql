-- Reports and laboratories per canonical region and year, over the latest version of every report.
WITH latest AS (
    SELECT * FROM primary_labs QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1
)
SELECT coalesce(canonical, region) AS region, year, count(*) AS reports, sum(total)::BIGINT AS labs
FROM latest LEFT JOIN region_aliases ON region = alias
WHERE status_sekolah <> 'Negeri dan Swasta' GROUP BY 1, 2
