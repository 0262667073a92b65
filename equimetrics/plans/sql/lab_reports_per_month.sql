-- Primary lab report rows and laboratories per calendar month received.
SELECT date_trunc('month', reported_at)::TIMESTAMP AS month, count(*)::BIGINT AS report_rows, CAST(sum(total) AS BIGINT) AS labs
FROM primary_labs GROUP BY 1
