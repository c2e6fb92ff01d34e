-- After the whole stream, the status history without repeats.
SELECT DISTINCT cert_id, status_id, changed_at, recorded_at, rtrim(changed_by) AS changed_by
FROM status_history
