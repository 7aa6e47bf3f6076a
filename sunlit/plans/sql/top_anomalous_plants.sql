-- The 10 plants with most anomalous windows, ties by plant_id, ranked from 1.
WITH c AS ({classified}), p AS (
  SELECT plant_id, COUNT(*) FILTER (WHERE anomaly_type <> 'none') AS anomalous_windows, max(anomaly_score) AS max_score
  FROM c GROUP BY plant_id
)
SELECT CAST(row_number() OVER (ORDER BY anomalous_windows DESC, plant_id) AS INTEGER) AS rank,
       plant_id, anomalous_windows, max_score
FROM p WHERE anomalous_windows > 0
ORDER BY rank
LIMIT 10
