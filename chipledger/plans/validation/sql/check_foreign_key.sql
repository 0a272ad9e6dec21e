-- Rows that link to a chip or species that doesn't exist.
WITH links(table_name, row_key, missing_id) AS (
    SELECT 'pets', id, chip_id FROM pets
    UNION SELECT 'pet_intake', row_id, chip_id FROM pet_intake
    UNION SELECT 'tag_attempts', attempt_id, chip_id FROM tag_attempts
)
SELECT * FROM links WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM chips)
UNION ALL
SELECT 'breeds', id, species_id FROM breeds WHERE species_id NOT IN (SELECT id FROM species)
