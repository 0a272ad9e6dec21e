-- Waiting pets and spare chips, paired by their places in id order.
WITH waiting AS (
    SELECT row_number() OVER (ORDER BY id) AS pair_no, id AS pet_id
    FROM pets
    WHERE chip_id IS NULL AND deleted = 0
),
spare AS (
    SELECT row_number() OVER (ORDER BY id) AS pair_no, id AS chip_id, code
    FROM chips
    WHERE deleted = 0 AND NOT EXISTS (SELECT 1 FROM pets WHERE pets.chip_id = chips.id)
)
SELECT pair_no, pet_id, chip_id, code,
       CASE WHEN chip_id IS NULL THEN 'waiting' WHEN pet_id IS NULL THEN 'spare' ELSE 'assigned'
       END AS outcome
FROM waiting FULL JOIN spare USING (pair_no)
