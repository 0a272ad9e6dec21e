-- One generated chip and pet for every chip of the withdrawn load, from the catalogs as stored.
WITH offered(list, id, name, longest) AS (
    SELECT 'site', id, name, 100 FROM sites
    UNION ALL SELECT 'species', id, name, 50 FROM species
    UNION ALL SELECT kind, id, name, 40 FROM name_catalog WHERE kind IN ('pet', 'owner')
),
seeded AS (
    SELECT list, id, name FROM offered
    QUALIFY length(name) <= longest
        AND id = min(id) OVER (PARTITION BY list, strip_accents(lower(rtrim(name, ' '))))
),
kept(list, id, name, species) AS (
    SELECT *, NULL FROM seeded
    UNION ALL
    SELECT 'breed', b.id, b.name, s.name
    FROM breeds b JOIN seeded s ON s.list = 'species' AND s.id = b.species_id
    WHERE length(b.name) <= 80 AND NOT EXISTS (
        SELECT 1 FROM registry_changes c WHERE op = 'delete_species' AND c.species_id = s.id
    )
),
entries AS (
    SELECT *, row_number() OVER (PARTITION BY list ORDER BY id) - 1 AS place,
           count(*) OVER (PARTITION BY list) AS size
    FROM kept
),
pairs AS (
    SELECT row_number() OVER () AS n, printf('%06d', n) AS serial,
           DATE '2024-08-31' - 3650 + (n % 3650)::INT AS born_on
    FROM chips
    WHERE starts_with(strip_accents(lower(code)), 'chip-lote1-')
)
SELECT n + (SELECT coalesce(max(id), 0) FROM chips) AS chip_id,
       'CHIP-LOTE1-' || serial AS code,
       least(born_on + 60 + (n % 200)::INT, DATE '2024-08-31') AS implanted_on,
       s.name AS site, if(n % 200 = 0, 'Control masivo' || n, NULL) AS notes,
       n + (SELECT coalesce(max(id), 0) FROM pets) AS pet_id,
       p.name, b.species, b.name AS breed, born_on, o.name || ' Apellido' || serial AS owner
FROM pairs
LEFT JOIN entries s ON s.list = 'site' AND s.place = (n - 1) % s.size
LEFT JOIN entries p ON p.list = 'pet' AND p.place = (n - 1) % p.size
LEFT JOIN entries b ON b.list = 'breed' AND b.place = (n - 1) % b.size
LEFT JOIN entries o ON o.list = 'owner' AND o.place = n % o.size
