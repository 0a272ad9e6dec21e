-- Cats that got their chip at 90 to 125 days of age at one site.
SELECT name AS pet_name, species, breed, born_on, implanted_on, site,
       (implanted_on - born_on)::INT AS gap_days
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on - born_on BETWEEN 90 AND 125
  AND strip_accents(lower(rtrim(species, ' '))) = 'felinos'
  AND strip_accents(lower(rtrim(site, ' '))) = 'clinica torden'
