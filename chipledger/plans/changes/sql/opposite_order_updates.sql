-- Pets and chips that some transactions touch in one order and some in the other.
WITH pet_touches AS (
    SELECT txn_id, pet_id, min(change_id) AS pet_at
    FROM registry_changes WHERE pet_id IS NOT NULL GROUP BY 1, 2
),
chip_touches AS (
    SELECT txn_id, chip_id, min(change_id) AS chip_at
    FROM registry_changes WHERE chip_id IS NOT NULL GROUP BY 1, 2
)
SELECT pet_id, chip_id, count(*) FILTER (pet_at < chip_at) AS pet_first,
       count(*) FILTER (chip_at < pet_at) AS chip_first, min(txn_id) AS first_txn_id
FROM pet_touches JOIN chip_touches USING (txn_id)
WHERE pet_at <> chip_at
GROUP BY 1, 2
HAVING pet_first > 0 AND chip_first > 0
