-- Per anomaly type (not none) over the 24 hours before as_of: rows, mean and highest score.
SELECT anomaly_type, COUNT(*) AS total, avg(anomaly_score) AS avg_score, max(anomaly_score) AS max_score
FROM metric_rows
WHERE window_start BETWEEN TIMESTAMPTZ '2026-05-30 23:59:59+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
  AND anomaly_type <> 'none'
GROUP BY anomaly_type
ORDER BY total DESC
