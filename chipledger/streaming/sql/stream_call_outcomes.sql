-- Every tagging call's outcome, once all attempts have arrived.
SELECT call_id, chip_id, count(*) OVER same_call AS attempts,
       epoch_us(max(ended_at) OVER same_call) - epoch_us(min(started_at) OVER same_call)
           AS elapsed_us,
       CASE WHEN error_code IS NULL THEN 'committed'
            WHEN error_code IN (1213, 1205) THEN if(attempt >= 3, 'gave_up', 'retrying')
            ELSE 'aborted'
       END AS outcome
FROM (SELECT DISTINCT * FROM tag_attempts)
WINDOW same_call AS (PARTITION BY call_id)
QUALIFY row_number() OVER (same_call ORDER BY attempt DESC, attempt_id DESC) = 1
