-- Epoch-aligned UTC minutes with more than 100 dead-letter rows.
SELECT make_timestamp(epoch_us(failure_timestamp) - epoch_us(failure_timestamp) % 60000000) AS minute_start,
       COUNT(*) AS failures
FROM dead_letters
GROUP BY 1
HAVING COUNT(*) > 100
