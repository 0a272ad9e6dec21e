-- The first valid offer of every new code, once all offers have arrived.
WITH offers AS (
    SELECT DISTINCT row_id, omitted,
           if('deleted' IN omitted, 0, deleted)::TINYINT AS deleted,
           if('code' IN omitted, NULL, code) AS code,
           if('implanted_on' IN omitted, NULL, implanted_on) AS implanted_on,
           if('site' IN omitted, NULL, site) AS site,
           if('notes' IN omitted, NULL, notes) AS notes
    FROM chip_intake
)
SELECT row_id, deleted, code, implanted_on, site, notes, count(*) OVER same_code AS offers
FROM offers
WHERE deleted IN (0, 1) AND length(code) <= 25
  AND (implanted_on > DATE '2024-08-31' OR length(site) > 120 OR length(notes) > 255) IS NOT TRUE
  AND strip_accents(lower(rtrim(code, ' ')))
      NOT IN (SELECT strip_accents(lower(rtrim(code, ' '))) FROM chips)
WINDOW same_code AS (PARTITION BY strip_accents(lower(rtrim(code, ' '))))
QUALIFY row_id = min(row_id) OVER same_code
