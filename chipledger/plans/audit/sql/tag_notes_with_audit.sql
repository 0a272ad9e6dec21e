-- The notes of every chip after the tags of all successful attempts.
WITH tags AS (
    SELECT chip_id, list('[' || label || ' T' || attempt || '] ' ORDER BY attempt_id) AS tags
    FROM (SELECT DISTINCT * FROM tag_attempts WHERE error_code IS NULL)
    GROUP BY chip_id
)
SELECT id, list_reduce(
           list_prepend(notes, coalesce(tags, [])),
           lambda so_far, tag:
               if(length(tag || coalesce(so_far, '')) > 255, so_far, tag || coalesce(so_far, ''))
       ) AS notes
FROM chips LEFT JOIN tags ON chip_id = id
