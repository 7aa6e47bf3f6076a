-- Expected power per window from the rounded mean irradiance and module temperature.
WITH m AS ({window_metrics})
SELECT plant_id, bucket_start, avg_ghi, avg_module_temp_c,
       greatest((avg_ghi * 0.005) * (1 - greatest(avg_module_temp_c - 25, 0) * 0.004), 0) AS predicted_power_mw
FROM m
