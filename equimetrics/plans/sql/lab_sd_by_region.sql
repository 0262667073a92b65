-- Primary laboratories per canonical region over all years.
SELECT coalesce(a.canonical, p.region) AS region, CAST(sum(p.total) AS BIGINT) AS lab_sd
FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
WHERE p.status_sekolah IS NOT NULL AND p.status_sekolah <> 'Negeri dan Swasta'
GROUP BY 1
