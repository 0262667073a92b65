-- Primary lab reports without subtotal or status-less rows.
SELECT report_id, region, regency, status_sekolah, total, year, reported_at FROM primary_labs
WHERE status_sekolah IS NOT NULL AND status_sekolah <> 'Negeri dan Swasta'
