-- Free-text sites, species and breeds that the catalogs don't know.
WITH known_species AS (SELECT id, strip_accents(lower(rtrim(name, ' '))) AS name FROM species),
offences(problem, bad_value, species, id) AS (
    SELECT 'site', site, NULL::VARCHAR, id
    FROM chips
    WHERE site IS NOT NULL AND strip_accents(lower(rtrim(site, ' ')))
        NOT IN (SELECT strip_accents(lower(rtrim(name, ' '))) FROM sites)
    UNION ALL
    SELECT 'species', species, NULL, id
    FROM pets
    WHERE strip_accents(lower(rtrim(species, ' '))) NOT IN (SELECT name FROM known_species)
    UNION ALL
    SELECT 'breed', breed, species, id
    FROM pets p
    WHERE breed IS NOT NULL
      AND strip_accents(lower(rtrim(species, ' '))) IN (SELECT name FROM known_species)
      AND NOT EXISTS (
          FROM breeds b JOIN known_species s ON s.id = b.species_id
          WHERE s.name = strip_accents(lower(rtrim(p.species, ' ')))
            AND strip_accents(lower(rtrim(b.name, ' '))) = strip_accents(lower(rtrim(p.breed, ' ')))
      )
)
SELECT problem, min(bad_value) AS bad_value, min(species) AS species,
       count(*) AS row_count, min(id) AS first_id
FROM offences
GROUP BY problem, strip_accents(lower(rtrim(bad_value, ' '))),
         strip_accents(lower(rtrim(species, ' ')))
