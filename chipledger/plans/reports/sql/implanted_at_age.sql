-- Pets that got their chip at exactly 100 days of age.
SELECT name AS pet_name, species, breed, born_on, implanted_on,
       (implanted_on - born_on)::INT AS gap_days
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on - born_on = 100
