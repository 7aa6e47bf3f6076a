-- Daily per-plant roll-up of scored windows.
WITH c AS ({classified})
SELECT plant_id, CAST(bucket_start AS DATE) AS day, COUNT(*) AS windows,
       COUNT(*) FILTER (WHERE anomaly_type <> 'none') AS anomalous,
       COUNT(*) FILTER (WHERE anomaly_type = 'thermal_anomaly') AS thermal,
       COUNT(*) FILTER (WHERE anomaly_type = 'irradiance_drop') AS irradiance,
       COUNT(*) FILTER (WHERE anomaly_type = 'inverter_failure') AS inverter,
       max(anomaly_score) AS max_score, SUM(reading_count) AS readings
FROM c
GROUP BY 1, 2
