-- Chip ids and pet links after each chip's first rekey request, where that is granted.
WITH requests AS (
    SELECT DISTINCT ON (chip_id) chip_id AS old_id, new_chip_id AS new_id
    FROM registry_changes
    WHERE op = 'rekey_chip' AND chip_id IN (SELECT id FROM chips)
    ORDER BY change_id
),
granted AS (
    SELECT * FROM requests
    WHERE new_id >= 0 AND new_id NOT IN (SELECT id FROM chips)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
),
links(table_name, id, link) AS (
    SELECT 'chips', id, id FROM chips UNION ALL SELECT 'pets', id, chip_id FROM pets
)
SELECT table_name, id AS old_id, coalesce(new_id, link) AS chip_id, new_id IS NOT NULL AS rekeyed
FROM links LEFT JOIN granted ON granted.old_id = link
