-- Status history without repeats; changed_by right-trimmed.
SELECT DISTINCT cert_id, status_id, changed_at, recorded_at, rtrim(changed_by) AS changed_by
FROM status_history
