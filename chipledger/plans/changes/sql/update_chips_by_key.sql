-- Chips after the last allowed update of each column.
WITH winners AS (
    SELECT DISTINCT ON (chip_id, op) chip_id, op, new_text, new_date
    FROM registry_changes
    WHERE op = 'set_implanted_on'
       OR op = 'set_site' AND (length(new_text) > 120) IS NOT TRUE
       OR op = 'set_notes' AND (length(new_text) > 255) IS NOT TRUE
    ORDER BY change_id DESC
),
updated AS (
    SELECT id, deleted, code,
           if(d.op IS NULL, implanted_on, d.new_date) AS implanted_on,
           if(s.op IS NULL, site, s.new_text) AS site,
           if(n.op IS NULL, notes, n.new_text) AS notes
    FROM chips
    LEFT JOIN winners d ON d.chip_id = id AND d.op = 'set_implanted_on'
    LEFT JOIN winners s ON s.chip_id = id AND s.op = 'set_site'
    LEFT JOIN winners n ON n.chip_id = id AND n.op = 'set_notes'
)
SELECT u.*, u IS DISTINCT FROM c AS changed FROM updated u JOIN chips c USING (id)
