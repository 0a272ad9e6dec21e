-- Every rule that an offered chip breaks.
WITH offers AS (
    SELECT DISTINCT row_id, omitted,
           if('deleted' IN omitted, 0, deleted)::TINYINT AS deleted,
           if('code' IN omitted, NULL, code) AS code,
           if('implanted_on' IN omitted, NULL, implanted_on) AS implanted_on,
           if('site' IN omitted, NULL, site) AS site,
           if('notes' IN omitted, NULL, notes) AS notes
    FROM chip_intake
)
SELECT row_id, 'not_null' AS rule, 'deleted' AS column_name, NULL::VARCHAR AS bad_value
    FROM offers WHERE deleted IS NULL
UNION ALL SELECT row_id, 'not_null', 'code', NULL FROM offers WHERE code IS NULL
UNION ALL SELECT row_id, 'max_length', 'code', code FROM offers WHERE length(code) > 25
UNION ALL SELECT row_id, 'max_length', 'site', site FROM offers WHERE length(site) > 120
UNION ALL SELECT row_id, 'max_length', 'notes', notes FROM offers WHERE length(notes) > 255
UNION ALL SELECT row_id, 'flag', 'deleted', deleted::VARCHAR FROM offers WHERE deleted NOT IN (0, 1)
UNION ALL SELECT row_id, 'not_future', 'implanted_on', implanted_on::VARCHAR
    FROM offers WHERE implanted_on > DATE '2024-08-31'
