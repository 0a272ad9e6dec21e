-- Dogs that got a chip in the last year, per site.
SELECT min(site) AS site, count(*) AS implants
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE strip_accents(lower(rtrim(species, ' '))) = 'caninos'
  AND implanted_on >= DATE '2023-08-31'
GROUP BY strip_accents(lower(rtrim(site, ' ')))
ORDER BY implants DESC
