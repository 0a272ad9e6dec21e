-- The two chipped pets with the lowest ids.
SELECT id AS pet_a, chip_id AS chip_a,
       lead(id) OVER by_id AS pet_b, lead(chip_id) OVER by_id AS chip_b
FROM pets
WHERE chip_id IS NOT NULL
WINDOW by_id AS (ORDER BY id)
QUALIFY row_number() OVER by_id = 1 AND pet_b IS NOT NULL
