-- Per plant: stored rows of the hour before as_of, first/last window start, plain mean power.
SELECT plant_id, COUNT(*) AS total_records, min(window_start) AS first_window, max(window_start) AS last_window,
       avg(avg_power_mw) AS avg_power
FROM metric_rows
WHERE window_start BETWEEN TIMESTAMPTZ '2026-05-31 22:59:59+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
GROUP BY plant_id
ORDER BY total_records DESC
