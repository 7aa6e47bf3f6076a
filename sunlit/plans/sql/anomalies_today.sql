-- Per anomaly type (not none) since midnight UTC of the as_of day: rows and mean score.
SELECT anomaly_type, COUNT(*) AS total, avg(anomaly_score) AS avg_score
FROM metric_rows
WHERE window_start BETWEEN TIMESTAMPTZ '2026-05-31 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
  AND anomaly_type <> 'none'
GROUP BY anomaly_type
ORDER BY total DESC
