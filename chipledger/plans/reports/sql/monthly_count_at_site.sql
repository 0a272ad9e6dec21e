-- Cats that got a chip at one site in the last year, per month.
SELECT year(implanted_on)::INT AS year, month(implanted_on)::INT AS month,
       min(site) AS site, count(*) AS implants
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE strip_accents(lower(rtrim(species, ' '))) = 'felinos'
  AND strip_accents(lower(rtrim(site, ' '))) = 'clinica brezal'
  AND implanted_on >= DATE '2023-08-31'
GROUP BY 1, 2
ORDER BY 1 DESC, 2 DESC
