-- Each measurement's three runs side by side, and their median.
WITH runs AS (
    SELECT measurement_id, query_code, upper(strip_accents(rtrim(variant, ' '))) AS variant, run,
           epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM run_times
)
SELECT measurement_id, query_code, variant,
       max(micros) FILTER (run = 1) AS run1_us,
       max(micros) FILTER (run = 2) AS run2_us,
       max(micros) FILTER (run = 3) AS run3_us,
       run1_us + run2_us + run3_us
           - least(run1_us, run2_us, run3_us) - greatest(run1_us, run2_us, run3_us) AS median_us
FROM runs
WHERE variant IN ('BASE', 'FORCE', 'IGNORE')
GROUP BY 1, 2, 3
