-- Each chip's periods at a site.
WITH places(chip_id, site, change_id, valid_from) AS (
    SELECT id, site, NULL::BIGINT, NULL::TIMESTAMP FROM chips
    UNION
    SELECT chip_id, new_text, change_id, changed_at
    FROM registry_changes SEMI JOIN chips ON chip_id = id
    WHERE op = 'set_site' AND (length(new_text) > 120) IS NOT TRUE
),
openings AS (
    SELECT * FROM places
    WINDOW history AS (PARTITION BY chip_id ORDER BY change_id NULLS FIRST)
    QUALIFY change_id IS NULL OR strip_accents(lower(rtrim(site, ' ')))
        IS DISTINCT FROM lag(strip_accents(lower(rtrim(site, ' ')))) OVER history
)
SELECT chip_id, row_number() OVER history AS period_no, site, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY chip_id ORDER BY change_id NULLS FIRST)
