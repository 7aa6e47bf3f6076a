"""Jobs over the raw ``payloads`` table: reading, de-duplication and validation.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import payloads as P
from ..operators.deadletter import dead_letter_rows, payload_text
from ..session import apply_required_conf
from ..sources.tables import read_payloads as _read_payloads
from ..sources.tables import table_path


def _payloads(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    apply_required_conf(spark)
    df = _read_payloads(spark, tables_dir)
    if with_position:
        # The file and row position identify a delivery exactly, even among
        # byte-identical redeliveries, and stay the same on every rerun.
        df = df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                       F.col("_metadata.row_index").alias("_src_row"))
    return df


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw messages read with the declared schema; nothing parsed or dropped."""
    apply_required_conf(spark)
    return _read_payloads(spark, tables_dir)


def dedup_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id (broker redeliveries are exact copies).

    A mergeable ``any_value`` per id reduces a heavily redelivered message
    map-side before the shuffle.
    """
    df = _read_payloads(spark, tables_dir)
    return df.groupBy("message_id").agg(F.any_value(F.struct("publish_time", "value")).alias("r")).select(
        "message_id", "r.publish_time", "r.value")


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: valid UTF-8, and exactly one JSON object."""
    return P.parse_bodies(_payloads(spark, tables_dir)).select("message_id", "publish_time", "utf8_ok", "is_object")


def _object_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_fields(P.parse_bodies(_payloads(spark, tables_dir))).filter("is_object")


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required keys present, no unknown keys, values of the right JSON kind."""
    df = P.schema_checks(_object_rows(spark, tables_dir))
    return df.select("message_id", "missing_keys", "unknown_keys", "wrong_type", "schema_ok")


def check_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed ids and their length checks (rows with a non-text id are left out)."""
    df = P.string_checks(_object_rows(spark, tables_dir)).filter("_strings_checked")
    return df.select("message_id", F.col("_t_event_id").alias("event_id"), F.col("_t_plant_id").alias("plant_id"),
                     F.col("_t_sensor_id").alias("sensor_id"), "event_id_ok", "plant_id_ok", "sensor_id_ok",
                     "strings_ok")


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure outside its inclusive range, all listed together."""
    df = P.range_checks(_object_rows(spark, tables_dir))
    return df.select("message_id", "out_of_range", "ranges_ok")


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor type is one of the four allowed values (rows without a text type are left out)."""
    df = P.enum_check(_object_rows(spark, tables_dir)).filter(F.col("_k_sensor_type") == "STRING")
    return df.select("message_id", F.col("_t_sensor_type").alias("sensor_type"), "type_ok")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO 8601 event time in UTC (rows without a text timestamp are left out)."""
    df = P.time_check(_object_rows(spark, tables_dir)).filter(F.col("_k_timestamp") == "STRING")
    return df.select("message_id", "event_time", "time_ok")


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen typed fields of every object body, valid or not."""
    df = P.time_check(_object_rows(spark, tables_dir))
    return df.select("message_id", *[c.alias(n) for n, c in P.typed_columns()])


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its verdict, reasons and (when valid) typed fields."""
    return P.validate(_payloads(spark, tables_dir)).drop("value")


def contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of missing required fields and bound breaches per field."""
    return P.audit(_payloads(spark, tables_dir))


def format_dlq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter rows for messages whose body is not a single JSON object."""
    df = P.parse_bodies(_payloads(spark, tables_dir, with_position=True)).filter(~F.col("is_object"))
    errors = F.when(~F.col("utf8_ok"), F.array(F.lit("payload: body is not valid UTF-8"))).otherwise(
        F.array(F.lit("payload: body is not exactly one JSON object")))
    return dead_letter_rows(df, payload=payload_text(F.col("value")), errors=errors, step="parse",
                            id_parts=[F.col("_src_file"), F.col("_src_row")], keep=["message_id"])


__all__ = ["table_path"]
