-- Implants for every catalog site, species and month of the last year.
WITH counts AS (
    SELECT strip_accents(lower(rtrim(site, ' '))) AS site,
           strip_accents(lower(rtrim(species, ' '))) AS species,
           date_trunc('month', implanted_on) AS first_day, count(*) AS implants
    FROM pets p JOIN chips c ON c.id = p.chip_id
    GROUP BY 1, 2, 3
),
months(first_day) AS (FROM generate_series(DATE '2023-09-01', DATE '2024-08-01', INTERVAL 1 MONTH))
SELECT si.id AS site_id, si.name AS site, sp.id AS species_id, sp.name AS species,
       m.first_day::DATE AS month_start,
       coalesce((
           SELECT implants FROM counts
           WHERE counts.first_day = m.first_day
             AND counts.site = strip_accents(lower(rtrim(si.name, ' ')))
             AND counts.species = strip_accents(lower(rtrim(sp.name, ' ')))
       ), 0) AS implants
FROM sites si, species sp, months m
