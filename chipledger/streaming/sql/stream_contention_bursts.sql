-- Each chip's bursts of lock failures, once all attempts have arrived.
WITH failures AS (
    SELECT *, (started_at > lag(started_at) OVER history + INTERVAL 60 SECOND) IS NOT FALSE AS opens
    FROM (SELECT DISTINCT * FROM tag_attempts)
    WHERE error_code IN (1213, 1205) AND chip_id IS NOT NULL
    WINDOW history AS (PARTITION BY chip_id ORDER BY started_at, attempt_id)
),
grouped AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY chip_id ORDER BY started_at, attempt_id) AS burst
    FROM failures
)
SELECT chip_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS failures,
       count(*) FILTER (error_code = 1213) AS deadlocks, count(DISTINCT call_id) AS calls
FROM grouped
GROUP BY chip_id, burst
