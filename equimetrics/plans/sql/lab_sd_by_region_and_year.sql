-- Primary laboratories and report rows per canonical region and year.
SELECT coalesce(a.canonical, p.region) AS region, p.year, CAST(sum(p.total) AS BIGINT) AS lab_sd, count(*)::BIGINT AS report_rows
FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
WHERE p.status_sekolah IS NOT NULL AND p.status_sekolah <> 'Negeri dan Swasta'
GROUP BY 1, 2
