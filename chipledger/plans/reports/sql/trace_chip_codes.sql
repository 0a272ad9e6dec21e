-- The chip and pets behind the three sample codes and every offered one.
WITH lookups AS (
    SELECT code AS asked FROM chip_intake WHERE code IS NOT NULL
    UNION
    VALUES ('k1'), ('K2 '), ('K3'' OR ''1''=''1')
)
SELECT asked,
       CASE WHEN c.id IS NULL THEN 'unknown' WHEN p.id IS NULL THEN 'spare' ELSE 'found' END
           AS outcome,
       c.id AS chip_id, code, implanted_on, site, p.id AS pet_id, name AS pet_name, species, owner
FROM lookups
LEFT JOIN chips c
  ON strip_accents(lower(rtrim(code, ' '))) = strip_accents(lower(rtrim(asked, ' ')))
LEFT JOIN pets p ON p.chip_id = c.id
