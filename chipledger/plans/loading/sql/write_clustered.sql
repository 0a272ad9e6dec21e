-- Chips per exact site and year, and pets per exact species and year.
WITH dated(table_name, group_name, day, id) AS (
    SELECT 'chips', site, implanted_on, id FROM chips
    UNION ALL SELECT 'pets', species, born_on, id FROM pets
)
SELECT table_name, group_name, year(day)::INT AS year, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, min(day) AS first_on, max(day) AS last_on
FROM dated
GROUP BY 1, 2, 3
