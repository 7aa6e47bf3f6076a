-- Per plant: staleness of the latest window and largest recent write delay, flagged at 10 and 5 minutes.
WITH r AS (
  SELECT plant_id, window_end, ingestion_timestamp FROM metric_rows
  WHERE window_end <= TIMESTAMPTZ '2026-05-31 23:59:59+00'
), a AS (
  SELECT plant_id,
         (epoch_us(TIMESTAMPTZ '2026-05-31 23:59:59+00') - epoch_us(max(window_end)))::DOUBLE / 1e6 AS staleness_s,
         max(CASE WHEN window_end >= TIMESTAMPTZ '2026-05-31 22:59:59+00'
                  THEN (epoch_us(ingestion_timestamp) - epoch_us(window_end))::DOUBLE / 1e6 END) AS max_write_delay_s
  FROM r GROUP BY plant_id
)
SELECT plant_id, staleness_s, max_write_delay_s, staleness_s > 600 AS stale,
       coalesce(max_write_delay_s > 300, false) AS lagging
FROM a
