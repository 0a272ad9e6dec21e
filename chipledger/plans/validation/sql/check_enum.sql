-- Timing measurements with a missing or unknown variant.
SELECT measurement_id, variant AS bad_value,
       if(variant IS NULL, 'not_null', 'enum') AS rule, count(*) AS row_count
FROM (SELECT DISTINCT * FROM run_times)
WHERE variant IS NULL
   OR strip_accents(lower(rtrim(variant, ' '))) NOT IN ('base', 'force', 'ignore')
GROUP BY measurement_id, variant
