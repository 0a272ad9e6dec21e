-- The implants of a freshly generated registry per month, site and species.
WITH usable_breeds AS (
    SELECT b.id, s.name AS species FROM breeds b JOIN species s ON s.id = species_id
),
picks AS (
    SELECT DATE '2024-08-31' + least(n % 3650 + n % 200 - 3590, 0)::INT AS implanted_on,
           1 + (n - 1) % (SELECT nullif(count(*), 0) FROM sites) AS site_id,
           1 + (n - 1) % (SELECT nullif(count(*), 0) FROM usable_breeds) AS breed_id
    FROM (SELECT row_number() OVER () AS n FROM pets)
)
SELECT year(implanted_on)::INT AS year, month(implanted_on)::INT AS month,
       s.name AS site, b.species, count(*) AS implants
FROM picks
LEFT JOIN sites s ON s.id = site_id
LEFT JOIN usable_breeds b ON b.id = breed_id
GROUP BY 1, 2, 3, 4
