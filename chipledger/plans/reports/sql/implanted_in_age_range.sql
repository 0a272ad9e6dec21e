-- Pets that got their chip at 95 to 105 days of age at one site.
SELECT name AS pet_name, species, breed, born_on, implanted_on, site,
       (implanted_on - born_on)::INT AS gap_days
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on - born_on BETWEEN 95 AND 105
  AND strip_accents(lower(rtrim(site, ' '))) = 'clinica brezal'
