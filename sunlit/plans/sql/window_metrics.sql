-- Window metrics per plant and epoch-aligned 15-minute window (DuckDB).
-- Means: exact decimal sums over the count; rounding half-even on the exact binary value.
WITH b AS (
  SELECT *, epoch_us("timestamp") - epoch_us("timestamp") % 900000000 AS bucket_us
  FROM readings
), a AS (
  SELECT plant_id, bucket_us,
         min("timestamp") AS window_start, max("timestamp") AS window_end,
         CAST(SUM(CAST(lmd_ghi AS DECIMAL(18, 8))) AS DOUBLE) / COUNT(*) AS mean_ghi,
         CAST(SUM(CAST(power_mw AS DECIMAL(18, 8))) AS DOUBLE) / COUNT(*) AS mean_power,
         CAST(SUM(CAST(module_temp_c AS DECIMAL(18, 8))) AS DOUBLE) / COUNT(*) AS mean_temp,
         max(power_mw) AS max_power, min(power_mw) AS min_power,
         COUNT(*) AS reading_count
  FROM b GROUP BY plant_id, bucket_us
)
SELECT plant_id,
       make_timestamp(bucket_us) AS bucket_start,
       make_timestamp(bucket_us + 900000000) AS bucket_end,
       window_start, window_end,
       CAST(printf('%.2f', mean_ghi) AS DOUBLE) AS avg_ghi,
       CAST(printf('%.4f', mean_power) AS DOUBLE) AS avg_power_mw,
       CAST(printf('%.4f', max_power) AS DOUBLE) AS max_power_mw,
       CAST(printf('%.4f', min_power) AS DOUBLE) AS min_power_mw,
       CAST(printf('%.1f', mean_temp) AS DOUBLE) AS avg_module_temp_c,
       reading_count
FROM a
