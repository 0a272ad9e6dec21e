-- Pets after the last allowed update of each column.
WITH winners AS (
    SELECT DISTINCT ON (pet_id, op) pet_id, op, new_text, new_date
    FROM registry_changes
    WHERE op = 'set_name' AND length(new_text) <= 60
       OR op = 'set_owner' AND length(new_text) <= 120
       OR op = 'set_breed' AND (length(new_text) > 60) IS NOT TRUE
       OR op = 'set_born_on' AND (new_date > DATE '2024-08-31') IS NOT TRUE
    ORDER BY change_id DESC
),
updated AS (
    SELECT id, deleted, if(n.op IS NULL, name, n.new_text) AS name, species,
           if(b.op IS NULL, breed, b.new_text) AS breed,
           if(d.op IS NULL, born_on, d.new_date) AS born_on,
           if(o.op IS NULL, owner, o.new_text) AS owner, chip_id
    FROM pets
    LEFT JOIN winners n ON n.pet_id = id AND n.op = 'set_name'
    LEFT JOIN winners b ON b.pet_id = id AND b.op = 'set_breed'
    LEFT JOIN winners d ON d.pet_id = id AND d.op = 'set_born_on'
    LEFT JOIN winners o ON o.pet_id = id AND o.op = 'set_owner'
)
SELECT u.*, u IS DISTINCT FROM p AS changed FROM updated u JOIN pets p USING (id)
