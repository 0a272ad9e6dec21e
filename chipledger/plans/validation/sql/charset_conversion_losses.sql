-- The values with code points above the highest of each set, looked at one by one.
WITH texts AS (
    SELECT 'chips' AS table_name, * FROM (
        UNPIVOT (SELECT id, code, site, notes FROM chips)
        ON code, site, notes INTO NAME column_name VALUE stored_value)
    UNION ALL
    SELECT 'pets', * FROM (
        UNPIVOT (SELECT id, name, species, breed, owner FROM pets)
        ON name, species, breed, owner INTO NAME column_name VALUE stored_value)
)
SELECT charset, table_name, id, column_name, stored_value,
       array_to_string([if(ord(c) > highest, '?', c) FOR c IN string_split(stored_value, '')], '')
           AS converted_value,
       len([c FOR c IN string_split(stored_value, '') IF ord(c) > highest])::INT AS lost
FROM texts, (VALUES ('utf8mb3', 65535), ('iso-8859-1', 255), ('ascii', 127)) sets(charset, highest)
WHERE lost > 0
