-- A collation key has the base letters first, up to the byte 01; accents and case come after it.
WITH keyed AS (
    SELECT *, regexp_extract(icu_sort_key(rtrim(owner, ' '), 'en'), '^((..)*?)01', 1) AS owner_key,
           regexp_extract(icu_sort_key(rtrim(name, ' '), 'en'), '^((..)*?)01', 1) AS name_key
    FROM pets
)
SELECT row_number() OVER (ORDER BY owner_key, name_key, id) AS line_no,
       dense_rank() OVER (ORDER BY owner_key) AS owner_no,
       owner, id AS pet_id, name AS pet_name, species
FROM keyed
ORDER BY line_no
