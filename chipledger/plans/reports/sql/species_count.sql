-- Dogs that got a chip in the twelve months to 2024-08-31, or later.
SELECT count(*) AS implants
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE strip_accents(lower(rtrim(species, ' '))) = 'caninos'
  AND implanted_on >= DATE '2023-08-31'
