-- Chip values that differ between the start of 2024-08-25 and now.
WITH versions(id, column_name, value, change_id, is_old) AS (
    SELECT id, column_name, value, NULL::BIGINT, true
    FROM (SELECT id, site, notes, implanted_on::VARCHAR AS implanted_on FROM chips)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (site, notes, implanted_on))
    UNION ALL
    SELECT chip_id, op[5:], if(op = 'set_implanted_on', new_date::VARCHAR, new_text), change_id,
           changed_at <= TIMESTAMP '2024-08-25 00:00:00'
    FROM registry_changes SEMI JOIN chips ON chip_id = id
    WHERE op = 'set_implanted_on'
       OR op = 'set_site' AND (length(new_text) > 120) IS NOT TRUE
       OR op = 'set_notes' AND (length(new_text) > 255) IS NOT TRUE
)
SELECT id, column_name,
       first(value ORDER BY change_id DESC NULLS LAST) FILTER (is_old) AS old_value,
       first(value ORDER BY change_id DESC NULLS LAST) AS new_value
FROM versions
GROUP BY 1, 2
HAVING old_value IS DISTINCT FROM new_value
