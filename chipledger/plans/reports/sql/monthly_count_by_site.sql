-- Cats that got a chip in the last six months, per month and site.
SELECT year(implanted_on)::INT AS year, month(implanted_on)::INT AS month,
       min(site) AS site, count(*) AS implants
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE strip_accents(lower(rtrim(species, ' '))) = 'felinos'
  AND implanted_on >= DATE '2024-02-29'
GROUP BY 1, 2, strip_accents(lower(rtrim(site, ' ')))
ORDER BY 1 DESC, 2 DESC, 4 DESC
