-- Primary lab reports with the status column renamed.
SELECT report_id, region, regency, status_sekolah AS school_status, total, year, reported_at FROM primary_labs
