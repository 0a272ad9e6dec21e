-- The columns of the three core tables, with their numbers of rows and of non-null values.
WITH filled AS (
    SELECT 'chips' AS table_name, (SELECT count(*) FROM chips) AS row_count, *
    FROM (SELECT count(COLUMNS(*)) FROM chips) counts(id, deleted, code, implanted_on, site, notes)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pets', (SELECT count(*) FROM pets), *
    FROM (SELECT count(COLUMNS(*)) FROM pets)
        counts(id, deleted, name, species, breed, born_on, owner, chip_id)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'audit_log', (SELECT count(*) FROM audit_log), *
    FROM (SELECT count(COLUMNS(*)) FROM audit_log)
        counts(id, label, attempt, error_code, message, detail, ts)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
),
declared(table_name, names, types) AS (
    VALUES ('chips', ['id', 'deleted', 'code', 'implanted_on', 'site', 'notes'],
            ['bigint', 'tinyint', 'string', 'date', 'string', 'string']),
           ('pets', ['id', 'deleted', 'name', 'species', 'breed', 'born_on', 'owner', 'chip_id'],
            ['bigint', 'tinyint', 'string', 'string', 'string', 'date', 'string', 'bigint']),
           ('audit_log', ['id', 'label', 'attempt', 'error_code', 'message', 'detail', 'ts'],
            ['bigint', 'string', 'int', 'int', 'string', 'string', 'timestamp_ntz'])
)
SELECT table_name, column_name, list_position(names, column_name)::INT AS ordinal,
       types[ordinal] AS data_type, row_count, filled
FROM filled JOIN declared USING (table_name)
