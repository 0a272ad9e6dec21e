-- The start and outcome rows that the tagging attempts add to the audit log.
WITH entries(attempt_id, step, label, attempt, error_code, message, detail, ts) AS (
    SELECT attempt_id, 1, label, attempt, NULL::INT, 'BEGIN', 'chip=' || chip_id, started_at
    FROM tag_attempts
    UNION
    SELECT attempt_id, 2, label, attempt, error_code, 'OK', 'commit', ended_at
    FROM tag_attempts WHERE error_code IS NULL
    UNION
    SELECT attempt_id, 2, label, attempt, error_code, error_message,
           if(error_code = 1213, 'deadlock', 'lock_wait_timeout'), ended_at
    FROM tag_attempts WHERE error_code IN (1213, 1205)
)
SELECT (SELECT coalesce(max(id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY attempt_id, step) AS id,
       label, attempt, error_code, message, detail, date_trunc('second', ts) AS ts
FROM entries
