-- Implants and reservations per month, site and species, once all pets have arrived.
SELECT date_trunc('month', implanted_on)::DATE AS month_start, min(site) AS site,
       min(species) AS species, count(*) AS implants,
       count(*) FILTER (born_on > DATE '2024-07-02') AS reserved
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on IS NOT NULL
GROUP BY 1, strip_accents(lower(rtrim(site, ' '))), strip_accents(lower(rtrim(species, ' ')))
