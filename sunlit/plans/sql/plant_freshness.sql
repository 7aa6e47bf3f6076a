-- Per plant: stored rows of the hour before as_of and the latest window start.
SELECT plant_id, COUNT(*) AS windows, max(window_start) AS last_window
FROM metric_rows
WHERE window_start BETWEEN TIMESTAMPTZ '2026-05-31 22:59:59+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
GROUP BY plant_id
