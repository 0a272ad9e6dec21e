-- The remaining chips, and every pet's link, after the requested chips are deleted.
WITH removed AS (
    SELECT id AS gone FROM chips
    WHERE id IN (SELECT chip_id FROM registry_changes WHERE op = 'delete_chip')
)
SELECT 'chips' AS table_name, id, id AS chip_id, false AS unlinked
FROM chips ANTI JOIN removed ON gone = id
UNION ALL
SELECT 'pets', id, if(gone IS NULL, chip_id, NULL), gone IS NOT NULL
FROM pets LEFT JOIN removed ON gone = chip_id
