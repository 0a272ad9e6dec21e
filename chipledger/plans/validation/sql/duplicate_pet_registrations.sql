-- Pets that share owner, name, species and birth date with another.
SELECT id, min(id) OVER animal AS first_id, count(*) OVER animal AS registrations,
       count(DISTINCT chip_id) OVER animal AS chips
FROM pets
WHERE born_on IS NOT NULL
WINDOW animal AS (
    PARTITION BY strip_accents(lower(rtrim(owner, ' '))), strip_accents(lower(rtrim(name, ' '))),
                 strip_accents(lower(rtrim(species, ' '))), born_on
)
QUALIFY registrations > 1
