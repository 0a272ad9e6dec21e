-- Every rule that an offered pet breaks.
WITH offers AS (
    SELECT DISTINCT row_id,
           if('deleted' IN omitted, 0, deleted) AS deleted,
           if('name' IN omitted, NULL, name) AS name,
           if('species' IN omitted, NULL, species) AS species,
           if('breed' IN omitted, NULL, breed) AS breed,
           if('born_on' IN omitted, NULL, born_on) AS born_on,
           if('owner' IN omitted, NULL, owner) AS owner,
           if('chip_id' IN omitted, NULL, chip_id) AS chip_id
    FROM pet_intake
)
SELECT row_id, 'not_null' AS rule, 'deleted' AS column_name, NULL::VARCHAR AS bad_value
    FROM offers WHERE deleted IS NULL
UNION ALL SELECT row_id, 'not_null', 'name', NULL FROM offers WHERE name IS NULL
UNION ALL SELECT row_id, 'not_null', 'species', NULL FROM offers WHERE species IS NULL
UNION ALL SELECT row_id, 'not_null', 'owner', NULL FROM offers WHERE owner IS NULL
UNION ALL SELECT row_id, 'max_length', 'name', name FROM offers WHERE length(name) > 60
UNION ALL SELECT row_id, 'max_length', 'species', species FROM offers WHERE length(species) > 30
UNION ALL SELECT row_id, 'max_length', 'breed', breed FROM offers WHERE length(breed) > 60
UNION ALL SELECT row_id, 'max_length', 'owner', owner FROM offers WHERE length(owner) > 120
UNION ALL SELECT row_id, 'unsigned', 'chip_id', chip_id::VARCHAR FROM offers WHERE chip_id < 0
UNION ALL SELECT row_id, 'not_future', 'born_on', born_on::VARCHAR
    FROM offers WHERE born_on > DATE '2024-08-31'
