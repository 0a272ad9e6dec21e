-- The chips of one load tag, numbered in id order.
SELECT id, code, row_number() OVER (ORDER BY id) AS rn
FROM chips
WHERE starts_with(strip_accents(lower(code)), 'chip-lote1-')
