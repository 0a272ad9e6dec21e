-- The pets of each owner of several, in pages of a hundred.
WITH lined_up AS (
    SELECT id, name, species, min(owner) OVER same_owner AS owner,
           count(*) OVER same_owner AS pets,
           row_number() OVER (same_owner ORDER BY id) AS line
    FROM pets
    WINDOW same_owner AS (PARTITION BY strip_accents(lower(rtrim(owner, ' '))))
)
SELECT owner, pets, (line + 99) // 100 AS page,
       string_agg(name, ', ' ORDER BY id) AS pet_names,
       string_agg(species, ', ' ORDER BY id) AS species_list
FROM lined_up
WHERE pets > 1
GROUP BY 1, 2, 3
