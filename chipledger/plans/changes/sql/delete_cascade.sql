-- Every species and breed: whether it is deleted, and how many pets it describes.
WITH catalog AS (
    SELECT *, EXISTS (
        FROM registry_changes WHERE op = 'delete_species' AND species_id = species.id
    ) AS removed
    FROM species
),
described AS (
    SELECT s.id AS species_id, strip_accents(lower(rtrim(breed, ' '))) AS breed
    FROM pets p JOIN species s
      ON strip_accents(lower(rtrim(p.species, ' '))) = strip_accents(lower(rtrim(s.name, ' ')))
)
SELECT 'species' AS table_name, id, name, removed,
       (SELECT count(*) FROM described WHERE species_id = catalog.id) AS pets
FROM catalog
UNION ALL
SELECT 'breeds', b.id, b.name, coalesce(removed, false),
       (SELECT count(*) FROM described d
        WHERE d.species_id = b.species_id AND d.breed = strip_accents(lower(rtrim(b.name, ' '))))
FROM breeds b LEFT JOIN catalog ON catalog.id = b.species_id
