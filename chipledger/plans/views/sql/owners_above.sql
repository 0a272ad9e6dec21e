-- Owners of more than two pets, with the pets listed in id order.
SELECT min(owner) AS owner, count(*) AS pets,
       string_agg(name, ', ' ORDER BY id) AS pet_names,
       string_agg(species, ', ' ORDER BY id) AS species_list
FROM pets
GROUP BY strip_accents(lower(rtrim(owner, ' ')))
HAVING count(*) > 2
ORDER BY 2 DESC, 1
