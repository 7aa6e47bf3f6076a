"""Declared schemas of the stored tables and of the job outputs.

Schemas are never inferred: every read and every streaming source uses one of
these ``StructType``s.
"""

from pyspark.sql import types as T

READING_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("plant_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lmd_ghi", T.DoubleType()),
    T.StructField("power_mw", T.DoubleType()),
    T.StructField("module_temp_c", T.DoubleType()),
    T.StructField("ambient_temp_c", T.DoubleType()),
    T.StructField("dc_voltage", T.DoubleType()),
    T.StructField("dc_current", T.DoubleType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
]

# One typed sensor reading (the thirteen contract fields).
READING = T.StructType(READING_FIELDS)

# Landed readings: the reading plus the time it arrived.
LANDED_READING = T.StructType(READING_FIELDS + [T.StructField("received_at", T.TimestampType())])

# Raw broker messages.
PAYLOAD = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Window aggregate columns shared by the metrics table and the stored panes.
_AGGREGATE_FIELDS = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_ghi", T.DoubleType()),
    T.StructField("avg_power_mw", T.DoubleType()),
    T.StructField("max_power_mw", T.DoubleType()),
    T.StructField("min_power_mw", T.DoubleType()),
    T.StructField("avg_module_temp_c", T.DoubleType()),
    T.StructField("reading_count", T.LongType()),
    T.StructField("predicted_power_mw", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("anomaly_score", T.DoubleType()),
]

# Stored metric rows written by earlier runs (one row per pane).
METRIC_ROW = T.StructType(
    [T.StructField("event_id", T.StringType()), T.StructField("plant_id", T.StringType())]
    + _AGGREGATE_FIELDS
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)

# The metrics table this library writes: stored-row columns plus the true
# window bounds, which the stored rows lack.
METRICS_TABLE = T.StructType(
    [T.StructField("event_id", T.StringType()), T.StructField("plant_id", T.StringType()),
     T.StructField("bucket_start", T.TimestampType()), T.StructField("bucket_end", T.TimestampType())]
    + _AGGREGATE_FIELDS
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)

# Dead-letter rows.
DEAD_LETTER = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("original_payload", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("failure_timestamp", T.TimestampType()),
    T.StructField("failed_step", T.StringType()),
])

METRICS_COLUMNS = [f.name for f in METRICS_TABLE.fields]
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER.fields]
READING_COLUMNS = [f.name for f in READING.fields]
