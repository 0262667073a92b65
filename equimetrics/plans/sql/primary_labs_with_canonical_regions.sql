-- Primary lab reports with alias spellings replaced by canonical names.
SELECT p.report_id, coalesce(a.canonical, p.region) AS region, p.regency, p.status_sekolah, p.total, p.year, p.reported_at
FROM primary_labs p LEFT JOIN region_aliases a ON p.region = a.alias
