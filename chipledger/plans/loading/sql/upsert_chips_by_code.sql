-- The chip table after the offered chips are merged into it by code.
WITH offers AS (
    SELECT DISTINCT row_id, omitted,
           if('deleted' IN omitted, 0, deleted)::TINYINT AS deleted,
           if('code' IN omitted, NULL, code) AS code,
           if('implanted_on' IN omitted, NULL, implanted_on) AS implanted_on,
           if('site' IN omitted, NULL, site) AS site,
           if('notes' IN omitted, NULL, notes) AS notes
    FROM chip_intake
),
winners AS (
    SELECT *, strip_accents(lower(rtrim(code, ' '))) AS plain_code
    FROM offers
    WHERE deleted IN (0, 1) AND length(code) <= 25
      AND (implanted_on > DATE '2024-08-31' OR length(site) > 120 OR length(notes) > 255)
          IS NOT TRUE
    QUALIFY row_id = max(row_id) OVER (PARTITION BY plain_code)
),
known AS (SELECT *, strip_accents(lower(rtrim(code, ' '))) AS plain_code FROM chips)
SELECT c.id,
       if(row_id IS NULL OR 'deleted' IN omitted, c.deleted, w.deleted) AS deleted,
       c.code,
       if(row_id IS NULL OR 'implanted_on' IN omitted, c.implanted_on, w.implanted_on)
           AS implanted_on,
       if(row_id IS NULL OR 'site' IN omitted, c.site, w.site) AS site,
       if(row_id IS NULL OR 'notes' IN omitted, c.notes, w.notes) AS notes,
       if(row_id IS NULL, 'kept', 'updated') AS outcome
FROM known c LEFT JOIN winners w USING (plain_code)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM chips) + row_number() OVER (ORDER BY row_id),
       deleted, code, implanted_on, site, notes, 'inserted'
FROM winners ANTI JOIN known USING (plain_code)
