-- All implants.
SELECT p.id AS pet_id, name AS pet_name, species, breed, born_on, owner, chip_id,
       code, implanted_on, site, notes
FROM pets p JOIN chips c ON c.id = p.chip_id
