-- Every rule, unique key and link that a stored chip or pet breaks.
WITH chip_checks AS (
    SELECT id, [
        ('not_null', 'deleted', NULL::VARCHAR, deleted IS NULL),
        ('not_null', 'code', NULL, code IS NULL),
        ('max_length', 'code', code, length(code) > 25),
        ('max_length', 'site', site, length(site) > 120),
        ('max_length', 'notes', notes, length(notes) > 255),
        ('flag', 'deleted', deleted::VARCHAR, deleted NOT IN (0, 1)),
        ('not_future', 'implanted_on', implanted_on::VARCHAR, implanted_on > DATE '2024-08-31'),
        ('unique', 'code', code, count(code) OVER same_code > 1)
    ] AS checks
    FROM chips
    WINDOW same_code AS (PARTITION BY strip_accents(lower(rtrim(code, ' '))))
),
pet_checks AS (
    SELECT id, [
        ('not_null', 'deleted', NULL::VARCHAR, deleted IS NULL),
        ('not_null', 'name', NULL, name IS NULL),
        ('not_null', 'species', NULL, species IS NULL),
        ('not_null', 'owner', NULL, owner IS NULL),
        ('max_length', 'name', name, length(name) > 60),
        ('max_length', 'species', species, length(species) > 30),
        ('max_length', 'breed', breed, length(breed) > 60),
        ('max_length', 'owner', owner, length(owner) > 120),
        ('unsigned', 'chip_id', chip_id::VARCHAR, chip_id < 0),
        ('not_future', 'born_on', born_on::VARCHAR, born_on > DATE '2024-08-31'),
        ('unique', 'chip_id', chip_id::VARCHAR, count(chip_id) OVER (PARTITION BY chip_id) > 1),
        ('foreign_key', 'chip_id', chip_id::VARCHAR,
         chip_id IS NOT NULL AND chip_id NOT IN (SELECT id FROM chips))
    ] AS checks
    FROM pets
),
made AS (
    SELECT 'chips' AS table_name, id, unnest(checks) AS result FROM chip_checks
    UNION ALL SELECT 'pets', id, unnest(checks) FROM pet_checks
)
SELECT table_name, id, result[1] AS rule, result[2] AS column_name, result[3] AS bad_value
FROM made
WHERE result[4]
