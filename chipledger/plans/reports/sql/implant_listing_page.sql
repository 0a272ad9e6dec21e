-- Lines 1,001 to 1,100 of all implants, newest first.
SELECT row_number() OVER (ORDER BY implanted_on DESC NULLS LAST, c.id, p.id) AS line_no,
       p.id AS pet_id, name AS pet_name, chip_id, code, implanted_on, site
FROM pets p JOIN chips c ON c.id = p.chip_id
QUALIFY line_no BETWEEN 1001 AND 1100
ORDER BY line_no
