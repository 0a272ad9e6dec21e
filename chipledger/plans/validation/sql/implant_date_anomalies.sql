-- Implants whose dates are missing, impossible or outside the usual ages.
SELECT p.id AS pet_id, chip_id, site, born_on, implanted_on,
       (implanted_on - born_on)::INT AS gap_days,
       CASE WHEN born_on IS NULL OR implanted_on IS NULL THEN 'missing_date'
            WHEN implanted_on > DATE '2024-08-31' THEN 'future'
            WHEN gap_days < 0 THEN 'before_birth'
            WHEN gap_days < 60 AND born_on <= DATE '2024-07-02' THEN 'too_young'
            WHEN gap_days > 259 THEN 'too_old'
       END AS problem
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE problem IS NOT NULL
