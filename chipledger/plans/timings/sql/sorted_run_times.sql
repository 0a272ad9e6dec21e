-- The finished runs of each measurement, from fastest to slowest.
WITH finished AS (
    SELECT measurement_id, query_code, upper(strip_accents(rtrim(variant, ' '))) AS variant, run,
           epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM (SELECT DISTINCT * FROM run_times WHERE ended_at IS NOT NULL)
)
SELECT measurement_id, query_code, variant, row_number() OVER by_speed AS place, run, micros,
       (micros::DECIMAL(22, 0) * 0.001)::DECIMAL(20, 2) AS ms
FROM finished
WHERE variant IN ('BASE', 'FORCE', 'IGNORE')
WINDOW by_speed AS (
    PARTITION BY measurement_id, query_code, variant ORDER BY micros, run NULLS FIRST
)
