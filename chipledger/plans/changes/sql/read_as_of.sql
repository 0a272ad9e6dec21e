-- Every chip's site at the start of 2024-08-25 and now.
WITH moves AS (
    SELECT * FROM registry_changes WHERE op = 'set_site' AND (length(new_text) > 120) IS NOT TRUE
),
pinned AS (
    SELECT DISTINCT ON (chip_id) * FROM moves
    WHERE changed_at <= TIMESTAMP '2024-08-25 00:00:00'
    ORDER BY change_id DESC
),
latest AS (SELECT DISTINCT ON (chip_id) * FROM moves ORDER BY change_id DESC)
SELECT id, if(p.op IS NULL, site, p.new_text) AS site_pinned, p.change_id AS version_pinned,
       if(l.op IS NULL, site, l.new_text) AS site_latest, l.change_id AS version_latest
FROM chips
LEFT JOIN pinned p ON p.chip_id = id
LEFT JOIN latest l ON l.chip_id = id
