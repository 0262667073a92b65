-- The latest version of every primary lab report.
SELECT report_id, region, regency, status_sekolah, total, year, reported_at FROM primary_labs
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1
