-- Per UTC day and failed step: failures and distinct error texts.
SELECT CAST(timezone('UTC', failure_timestamp) AS DATE) AS day, failed_step, COUNT(*) AS failures,
       COUNT(DISTINCT error_message) AS distinct_errors
FROM dead_letters
GROUP BY 1, 2
