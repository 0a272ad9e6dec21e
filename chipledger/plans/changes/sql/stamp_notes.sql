-- The notes of every chip after its last stamp that fits.
WITH stamps AS (
    SELECT DISTINCT ON (chip_id) chip_id,
           new_text || ' ' || strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS stamp
    FROM registry_changes
    WHERE op = 'stamp_notes' AND (length(stamp) > 255) IS NOT TRUE
    ORDER BY change_id DESC
)
SELECT id, if(chip_id IS NULL, notes, stamp) AS notes, chip_id IS NOT NULL AS stamped
FROM chips LEFT JOIN stamps ON chip_id = id
