-- Where each chip's chain of rekeys ends.
WITH RECURSIVE rekeys AS (
    SELECT DISTINCT change_id, chip_id, new_chip_id
    FROM registry_changes
    WHERE op = 'rekey_chip' AND new_chip_id >= 0 AND new_chip_id <> chip_id
),
walk(id, final_id, hops, last_change_id) AS (
    SELECT id, id, 0, NULL::BIGINT FROM chips
    UNION ALL
    SELECT id, arg_min(new_chip_id, change_id), hops + 1, min(change_id)
    FROM walk JOIN rekeys
      ON chip_id = final_id AND (last_change_id IS NULL OR change_id > last_change_id)
    GROUP BY id, hops
)
SELECT *, count(*) OVER (PARTITION BY final_id) > 1 AS shared
FROM (SELECT DISTINCT ON (id) * FROM walk ORDER BY hops DESC)
QUALIFY hops > 0
