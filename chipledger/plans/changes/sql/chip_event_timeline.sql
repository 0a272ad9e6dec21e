-- Implants, changes and tagging attempts, numbered per chip id.
WITH events(chip_id, precedence, origin, origin_id, happened_at, event) AS (
    SELECT id, 1, 'chips', id, implanted_on::TIMESTAMP, 'implant'
    FROM chips WHERE implanted_on IS NOT NULL
    UNION
    SELECT chip_id, 2, 'registry_changes', change_id, changed_at, op FROM registry_changes
    UNION
    SELECT chip_id, 3, 'tag_attempts', attempt_id, started_at,
           if(error_code IS NULL, 'tag', 'tag_failed')
    FROM tag_attempts
)
SELECT chip_id,
       row_number() OVER (PARTITION BY chip_id ORDER BY happened_at, precedence, origin_id) AS seq,
       origin, origin_id, happened_at, event
FROM events
WHERE chip_id IS NOT NULL
