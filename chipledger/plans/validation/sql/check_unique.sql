-- Offered codes and chip links that are stored already or offered more than once.
SELECT 'chip_intake' AS table_name, row_id, code AS bad_value,
       strip_accents(lower(rtrim(code, ' ')))
           IN (SELECT strip_accents(lower(rtrim(code, ' '))) FROM chips) AS in_stored,
       count(*) OVER (PARTITION BY strip_accents(lower(rtrim(code, ' ')))) AS offers
FROM (SELECT DISTINCT row_id, code FROM chip_intake WHERE code IS NOT NULL)
QUALIFY in_stored OR offers > 1
UNION ALL
SELECT 'pet_intake', row_id, chip_id::VARCHAR,
       chip_id IN (SELECT chip_id FROM pets WHERE chip_id IS NOT NULL) AS in_stored,
       count(*) OVER (PARTITION BY chip_id) AS offers
FROM (SELECT DISTINCT row_id, chip_id FROM pet_intake WHERE chip_id IS NOT NULL)
QUALIFY in_stored OR offers > 1
