-- Exact counts for every column of chips and pets.
WITH cells AS (
    SELECT 'chips' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM chips)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pets', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pets)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'chips' AS table_name, column_name FROM (DESCRIBE chips)
    UNION ALL SELECT 'pets', column_name FROM (DESCRIBE pets)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT strip_accents(lower(rtrim(value, ' ')))) AS distinct_count,
       count(DISTINCT value) AS spellings
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
