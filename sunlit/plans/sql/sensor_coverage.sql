-- Per plant and 15-minute window: distinct sensors in total and per type, and rows.
SELECT plant_id, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 900000000) AS bucket_start,
       COUNT(DISTINCT sensor_id) AS sensors,
       COUNT(DISTINCT sensor_id) FILTER (WHERE sensor_type = 'irradiance') AS irradiance,
       COUNT(DISTINCT sensor_id) FILTER (WHERE sensor_type = 'inverter') AS inverter,
       COUNT(DISTINCT sensor_id) FILTER (WHERE sensor_type = 'temperature') AS temperature,
       COUNT(DISTINCT sensor_id) FILTER (WHERE sensor_type = 'weather') AS weather,
       COUNT(*) AS readings
FROM readings
GROUP BY 1, 2
