-- The last proposal for each stored row and column, where it breaks a rule.
WITH proposals AS (
    SELECT 'pets' AS table_name, pet_id AS id, *
    FROM registry_changes
    WHERE op IN ('set_name', 'set_breed', 'set_owner', 'set_born_on')
      AND pet_id IN (SELECT id FROM pets)
    UNION ALL
    SELECT 'chips', chip_id, *
    FROM registry_changes
    WHERE op IN ('set_site', 'set_notes') AND chip_id IN (SELECT id FROM chips)
)
SELECT table_name, id, op[5:] AS column_name, change_id,
       CASE WHEN op IN ('set_name', 'set_owner') AND new_text IS NULL THEN 'not_null'
            WHEN op IN ('set_name', 'set_breed') AND length(new_text) > 60
              OR op IN ('set_owner', 'set_site') AND length(new_text) > 120
              OR op = 'set_notes' AND length(new_text) > 255 THEN 'max_length'
            WHEN op = 'set_born_on' AND new_date > DATE '2024-08-31' THEN 'not_future'
       END AS rule,
       if(op = 'set_born_on', new_date::VARCHAR, new_text) AS bad_value
FROM (SELECT DISTINCT ON (id, op) * FROM proposals ORDER BY change_id DESC)
WHERE rule IS NOT NULL
