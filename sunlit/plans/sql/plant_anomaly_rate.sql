-- Per plant over the seven days before as_of: rows, anomalous rows by type and their share.
SELECT plant_id, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE anomaly_type = 'thermal_anomaly') AS thermal,
       COUNT(*) FILTER (WHERE anomaly_type = 'irradiance_drop') AS irradiance,
       COUNT(*) FILTER (WHERE anomaly_type = 'inverter_failure') AS inverter,
       (COUNT(*) FILTER (WHERE anomaly_type IN ('thermal_anomaly', 'irradiance_drop', 'inverter_failure')))::DOUBLE
         / COUNT(*) AS anomaly_rate
FROM metric_rows
WHERE window_start BETWEEN TIMESTAMPTZ '2026-05-24 23:59:59+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
GROUP BY plant_id
