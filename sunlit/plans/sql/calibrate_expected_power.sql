-- Per plant least-squares coefficient of power on derated irradiance over windows with x > 0.
WITH m AS ({window_metrics}), x AS (
  SELECT plant_id, avg_power_mw AS p, avg_ghi * (1 - greatest(avg_module_temp_c - 25, 0) * 0.004) AS x FROM m
)
SELECT plant_id, SUM(x * p) / SUM(x * x) AS k, COUNT(*) AS windows, SUM(x * p) / SUM(x * x) / 0.005 AS ratio
FROM x WHERE x > 0
GROUP BY plant_id
