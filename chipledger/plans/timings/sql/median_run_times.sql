-- The median run time of each report and variant.
WITH finished AS (
    SELECT query_code, upper(strip_accents(rtrim(variant, ' '))) AS variant,
           epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM (SELECT DISTINCT * FROM run_times WHERE ended_at IS NOT NULL)
),
medians AS (
    SELECT query_code, variant, count(*) AS runs, median(micros)::DOUBLE AS median_us
    FROM finished
    WHERE variant IN ('BASE', 'FORCE', 'IGNORE')
    GROUP BY 1, 2
)
SELECT m.*, (m.median_us::DECIMAL(22, 1) * 0.001)::DECIMAL(20, 2) AS median_ms,
       m.median_us / nullif(base.median_us, 0) AS ratio_to_base
FROM medians m LEFT JOIN medians base ON base.query_code = m.query_code AND base.variant = 'BASE'
