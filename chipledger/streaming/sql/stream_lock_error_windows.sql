-- The audit log in one-hour windows that start every quarter hour, once all rows have arrived.
WITH placed AS (
    SELECT message, error_code,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM audit_log
)
SELECT window_start, count(*) AS log_rows,
       count(*) FILTER (message = 'BEGIN') AS starts,
       count(*) FILTER (message = 'OK') AS commits,
       count(*) FILTER (error_code = 1213) AS deadlocks,
       count(*) FILTER (error_code = 1205) AS timeouts,
       (deadlocks + timeouts) / nullif(commits + deadlocks + timeouts, 0) AS failure_rate
FROM placed
GROUP BY window_start
