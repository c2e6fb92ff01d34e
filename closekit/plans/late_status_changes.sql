-- Distinct history rows changed before 2020-02-01 and recorded on or after it,
-- with the whole days between change and recording.
SELECT DISTINCT cert_id, status_id, changed_at, recorded_at, changed_by,
    CAST(floor((epoch_us(recorded_at) - epoch_us(changed_at)) / 86400000000.0) AS INTEGER) AS delay_days
FROM status_history
WHERE changed_at < TIMESTAMP '2020-02-01 00:00:00' AND recorded_at >= TIMESTAMP '2020-02-01 00:00:00'
