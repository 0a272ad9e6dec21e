-- One generated chip and pet for every stored pet.
WITH usable_breeds AS (
    SELECT b.id, s.name AS species, b.name AS breed
    FROM breeds b JOIN species s ON s.id = species_id
),
pet_names AS (SELECT id, name FROM name_catalog WHERE kind = 'pet'),
owner_names AS (SELECT id, name FROM name_catalog WHERE kind = 'owner'),
pairs AS (
    SELECT row_number() OVER () AS n, printf('%06d', n) AS serial,
           DATE '2024-08-31' - 3650 + (n % 3650)::INT AS born_on
    FROM pets
),
picks AS (
    SELECT *, 1 + (n - 1) % (SELECT nullif(count(*), 0) FROM sites) AS site_id,
           1 + (n - 1) % (SELECT nullif(count(*), 0) FROM pet_names) AS name_id,
           1 + (n - 1) % (SELECT nullif(count(*), 0) FROM usable_breeds) AS breed_id,
           1 + n % (SELECT nullif(count(*), 0) FROM owner_names) AS owner_id
    FROM pairs
)
SELECT n + (SELECT coalesce(max(id), 0) FROM chips) AS chip_id,
       'CHIP-NUEVO1-' || serial AS code,
       least(born_on + 60 + (n % 200)::INT, DATE '2024-08-31') AS implanted_on,
       s.name AS site, if(n % 200 = 0, 'Control masivo' || n, NULL) AS notes,
       n + (SELECT coalesce(max(id), 0) FROM pets) AS pet_id,
       p.name, b.species, b.breed, born_on, o.name || ' Apellido' || serial AS owner
FROM picks
LEFT JOIN sites s ON s.id = site_id
LEFT JOIN pet_names p ON p.id = name_id
LEFT JOIN usable_breeds b ON b.id = breed_id
LEFT JOIN owner_names o ON o.id = owner_id
