-- Per species and birth year, how many pets have a chip and how early they got it.
SELECT min(species) AS species, year(born_on)::INT AS birth_year, count(*) AS pets,
       count(c.id) AS chipped, count(c.id) / count(*) AS coverage,
       median(implanted_on - born_on)::DOUBLE AS median_gap_days
FROM pets p LEFT JOIN chips c ON c.id = p.chip_id
GROUP BY strip_accents(lower(rtrim(species, ' '))), 2
