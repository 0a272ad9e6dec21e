-- The outcomes of the logged attempts on each chip.
WITH paired AS (
    SELECT message, attempt,
           if(regexp_full_match(detail, 'chip=[0-9]{1,18}'), detail[6:], NULL)::BIGINT AS chip_id,
           lead(message IS DISTINCT FROM 'BEGIN', 1, false) OVER calls AS answered,
           if(answered, lead(error_code) OVER calls, NULL) AS outcome_code
    FROM audit_log
    WINDOW calls AS (PARTITION BY label, attempt ORDER BY id)
)
SELECT chip_id, count(*) AS attempts,
       count(*) FILTER (answered AND outcome_code IS NULL) AS commits,
       count(*) FILTER (outcome_code = 1213) AS deadlocks,
       count(*) FILTER (outcome_code = 1205) AS timeouts,
       count(*) FILTER (NOT answered) AS unanswered,
       count(*) FILTER (outcome_code IN (1213, 1205) AND attempt >= 3) AS gave_up
FROM paired
WHERE message = 'BEGIN'
GROUP BY chip_id
