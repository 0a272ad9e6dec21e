-- Missing and repeated key values.
WITH keys(table_name, key1, key2, incomplete) AS (
    SELECT 'chips', id, NULL::INT, id IS NULL FROM chips
    UNION ALL SELECT 'pets', id, NULL, id IS NULL FROM pets
    UNION ALL SELECT 'chip_intake', row_id, NULL, row_id IS NULL FROM chip_intake
    UNION ALL SELECT 'pet_intake', row_id, NULL, row_id IS NULL FROM pet_intake
    UNION ALL SELECT 'tag_attempts', call_id, attempt, call_id IS NULL OR attempt IS NULL
        FROM tag_attempts
    UNION ALL SELECT 'run_times', measurement_id, run, measurement_id IS NULL OR run IS NULL
        FROM run_times
)
SELECT table_name, key1, key2, if(incomplete, 'not_null', 'unique') AS rule, count(*) AS row_count
FROM keys
GROUP BY table_name, key1, key2, incomplete
HAVING incomplete OR count(*) > 1
