-- One site's implants that are dated 95 to 105 days after the birth.
SELECT name AS pet_name, species, breed, born_on, implanted_on, site,
       (implanted_on - born_on)::INT AS gap_days
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on BETWEEN born_on + 95 AND born_on + 105
  AND strip_accents(lower(rtrim(site, ' '))) = 'clinica brezal'
