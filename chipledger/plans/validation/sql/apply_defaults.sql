-- Offered chips with their omitted columns defaulted.
SELECT DISTINCT row_id,
       if('deleted' IN omitted, 0, deleted)::TINYINT AS deleted,
       if('code' IN omitted, NULL, code) AS code,
       if('implanted_on' IN omitted, NULL, implanted_on) AS implanted_on,
       if('site' IN omitted, NULL, site) AS site,
       if('notes' IN omitted, NULL, notes) AS notes,
       len(list_intersect(['deleted', 'code', 'implanted_on', 'site', 'notes'], omitted))::INT
           AS defaulted
FROM chip_intake
