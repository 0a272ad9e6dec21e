-- Every offered catalog row with the first rule that it breaks, if any.
WITH offered(catalog_name, id, name, longest) AS (
    SELECT 'sites', id, name, 100 FROM sites
    UNION ALL SELECT 'species', id, name, 50 FROM species
    UNION ALL SELECT kind || '_names', id, name, 40 FROM name_catalog WHERE kind IN ('pet', 'owner')
),
judged AS (
    SELECT catalog_name, id, name,
           CASE WHEN length(name) > longest THEN 'max_length'
                WHEN id > min(id) OVER same_name THEN 'unique'
           END AS refused_for
    FROM offered
    WINDOW same_name AS (PARTITION BY catalog_name, strip_accents(lower(rtrim(name, ' '))))
)
SELECT * FROM judged
UNION ALL
SELECT 'breeds', id, name,
       CASE WHEN length(name) > 80 THEN 'max_length'
            WHEN species_id NOT IN (
                SELECT id FROM judged WHERE catalog_name = 'species' AND refused_for IS NULL
            ) THEN 'foreign_key'
       END
FROM breeds
