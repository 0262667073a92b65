-- Per quarter end and region: the latest versions received by then, without subtotals.
WITH moments AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(reported_at)) + INTERVAL 3 MONTH,
                                  date_trunc('quarter', max(reported_at)) + INTERVAL 3 MONTH, INTERVAL 3 MONTH))::TIMESTAMP AS as_of FROM primary_labs
), latest AS (
    SELECT * FROM moments JOIN primary_labs ON reported_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, report_id ORDER BY reported_at DESC) = 1
)
SELECT as_of, coalesce(canonical, region) AS region, count(*) AS reports, sum(total)::BIGINT AS labs
FROM latest LEFT JOIN region_aliases ON region = alias
WHERE status_sekolah <> 'Negeri dan Swasta' GROUP BY 1, 2
