"""Validation of raw JSON messages against the reading contract.

A message passes through one projection that adds, per row:

* ``utf8_ok`` / ``is_object`` - the body is valid UTF-8 and exactly one JSON
  object (RFC 8259; duplicate keys allowed, the last value counts),
* a ``map<string, variant>`` of its keys, from which every check reads.

Spark's JSON parser stops after the first complete value, so the body is
parsed inside a two-element array ``[body, "<marker>"]``: trailing text then
breaks the parse, and the second element must be the marker.  A body that
could itself spell the marker (it holds the marker text or a ``\\u`` escape)
is parsed once more with a second marker; no body can satisfy both.

Every check is a Column expression over that map, with no Python in the path, and a bad
row never fails the job.

Most messages are ordinary: an object of known keys with plain strings and numbers.  One
pattern tells these, one typed parse reads them, and those within all bounds are accepted
at once.  Everything else takes the way described above, which alone rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import contract
from ..functions.text import DECIMAL_TEXT, unicode_trim
from ..functions.timeparse import parse_iso_timestamp

_MARK_A = "#sunlit-end-a#"
_MARK_B = "#sunlit-end-b#"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _wrapped(text: Column, mark: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))


def _wrapped_ok(wrapped: Column, mark: str) -> Column:
    ok = ((F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2)
          & (F.schema_of_variant(F.try_variant_get(wrapped, "$[1]", "variant")) == "STRING")
          & (F.try_variant_get(wrapped, "$[1]", "string") == mark))
    return F.coalesce(ok, F.lit(False))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row: Spark copies no generator into the filters and columns that use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``utf8_ok``, ``is_object`` and ``_fields`` (the object as a map).

    Each step is its own column so the JSON text is parsed once per row (twice
    only for the rare body that could spell the end marker).
    """
    df = payloads.withColumn("_text", F.col("value").cast("string"))
    df = df.withColumn("utf8_ok", F.coalesce(F.is_valid_utf8("_text"), F.lit(False)))
    df = df.withColumn("_wa", F.when(F.col("utf8_ok"), _wrapped(F.col("_text"), _MARK_A)))
    ambiguous = F.contains(F.col("_text"), F.lit("#sunlit-end-")) | F.contains(F.col("_text"), F.lit("\\u"))
    ok_b = F.when(ambiguous, _wrapped_ok(_wrapped(F.col("_text"), _MARK_B), _MARK_B)).otherwise(F.lit(True))
    df = df.withColumn("_fields", F.when(_wrapped_ok(F.col("_wa"), _MARK_A) & ok_b,
                                         F.try_variant_get(F.col("_wa"), "$[0]", "map<string,variant>")))
    df = df.withColumn("is_object", F.col("_fields").isNotNull())
    return df.drop("_text", "_wa")


def with_fields(parsed: DataFrame) -> DataFrame:
    """Extract every contract field once into typed helper columns.

    ``_k_<f>``: JSON kind of a present, non-null value (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ...), null when absent or JSON null;
    ``_s_<f>``: JSON string value; ``_t_<f>``: it trimmed; ``_j_<f>``: JSON
    number as double; ``_n_<f>``: number or decimal text as double.  Later
    checks read only these columns.
    """
    kinds = parsed.withColumn("_kinds", F.transform_values("_fields", lambda k, v: F.schema_of_variant(v)))
    step = {}
    for f in contract.ALL_FIELDS:
        kind = F.try_element_at(F.col("_kinds"), F.lit(f))
        step[f"_k_{f}"] = F.when(kind != "VOID", kind)
        step[f"_v_{f}"] = F.try_element_at(F.col("_fields"), F.lit(f))
    df = kinds.withColumns(step)
    step = {}
    for f in contract.TEXT_FIELDS + contract.MEASURE_FIELDS:
        step[f"_s_{f}"] = F.when(F.col(f"_k_{f}") == "STRING", F.try_variant_get(F.col(f"_v_{f}"), "$", "string"))
    for f in contract.MEASURE_FIELDS:
        step[f"_j_{f}"] = F.when(F.col(f"_k_{f}").rlike(_NUMBER_KIND),
                                 F.try_variant_get(F.col(f"_v_{f}"), "$", "double"))
    df = df.withColumns(step)
    step = {f"_t_{f}": unicode_trim(F.col(f"_s_{f}")) for f in contract.TEXT_FIELDS + contract.MEASURE_FIELDS}
    df = df.withColumns(step)
    step = {f"_n_{f}": F.coalesce(F.col(f"_j_{f}"),
                                  F.when(F.col(f"_t_{f}").rlike(DECIMAL_TEXT), F.col(f"_t_{f}").cast("double")))
            for f in contract.MEASURE_FIELDS}
    return df.withColumns(step).drop("_kinds", *[f"_v_{f}" for f in contract.ALL_FIELDS])


def _present_col(f: str) -> Column:
    return F.col(f"_k_{f}").isNotNull()


def _sorted_names(conditions: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose condition holds."""
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(conditions, key=lambda x: x[0])]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def schema_checks(df: DataFrame) -> DataFrame:
    """``missing_keys``, ``unknown_keys``, ``wrong_type``, ``schema_ok``."""
    allowed = F.array(*[F.lit(f) for f in contract.ALL_FIELDS])
    missing = _sorted_names([(f, ~_present_col(f)) for f in contract.REQUIRED_FIELDS])
    unknown = F.array_sort(F.array_except(F.map_keys("_fields"), allowed))
    wrong = _sorted_names(
        [(f, _present_col(f) & (F.col(f"_k_{f}") != "STRING")) for f in contract.TEXT_FIELDS]
        + [(f, _present_col(f) & F.col(f"_n_{f}").isNull()) for f in contract.MEASURE_FIELDS]
    )
    return (df.withColumn("missing_keys", missing).withColumn("unknown_keys", unknown)
            .withColumn("wrong_type", wrong)
            .withColumn("schema_ok", (F.size("missing_keys") == 0) & (F.size("unknown_keys") == 0)
                        & (F.size("wrong_type") == 0)))


def string_checks(df: DataFrame) -> DataFrame:
    """Trimmed ids and their length checks; ``_strings_checked`` marks rows the check covers."""
    out = df
    oks = []
    for f, lo, hi in contract.ID_LENGTHS:
        n = F.length(F.col(f"_t_{f}"))
        ok = n >= lo if hi is None else n.between(lo, hi)
        out = out.withColumn(f"{f}_ok", F.coalesce(ok, F.lit(False)))
        oks.append(F.col(f"{f}_ok"))
    covered = None
    for f, _, _ in contract.ID_LENGTHS:
        c = ~_present_col(f) | (F.col(f"_k_{f}") == "STRING")
        covered = c if covered is None else covered & c
    ok_all = oks[0] & oks[1] & oks[2]
    return out.withColumn("_strings_checked", covered).withColumn("strings_ok", ok_all & covered)


def enum_check(df: DataFrame) -> DataFrame:
    """``type_ok``: the trimmed sensor type is one of the allowed values (case-sensitive)."""
    ok = F.col("_t_sensor_type").isin(*contract.SENSOR_TYPES)
    return df.withColumn("type_ok", F.coalesce(ok, F.lit(False)))


def time_check(df: DataFrame) -> DataFrame:
    """``event_time`` (UTC) and ``time_ok`` from the timestamp text."""
    t = parse_iso_timestamp(F.col("_s_timestamp"))
    return df.withColumn("event_time", t).withColumn("time_ok", F.col("event_time").isNotNull())


def range_checks(df: DataFrame) -> DataFrame:
    """``out_of_range`` (contract order) and ``ranges_ok``."""
    names = []
    for f, lo, hi, _ in contract.MEASURES:
        v = F.col(f"_n_{f}")
        # Test both bounds explicitly: NaN compares greater than any number in Spark.
        outside = v.isNotNull() & ~((v >= lo) & (v <= hi))
        names.append(F.when(outside, F.lit(f)))
    return (df.withColumn("out_of_range", F.array_compact(F.array(*names)))
            .withColumn("ranges_ok", F.size("out_of_range") == 0))


def checked(payloads: DataFrame) -> DataFrame:
    """All checks on every row (non-object rows get null fields and fail)."""
    df = with_fields(parse_bodies(payloads))
    return range_checks(time_check(enum_check(string_checks(schema_checks(df)))))


def typed_columns() -> list[tuple[str, Column]]:
    """The thirteen typed reading fields, as (name, Column), from the helper columns."""
    cols = [(f, F.col(f"_t_{f}")) for f in ("event_id", "plant_id", "sensor_id", "sensor_type")]
    cols.append(("timestamp", F.col("event_time")))
    cols += [(f, F.col(f"_n_{f}")) for f in contract.MEASURE_FIELDS]
    return cols


def error_list() -> Column:
    """``field: reason`` entries for a checked row; empty when it passes."""
    not_utf8 = F.array(F.lit("payload: body is not valid UTF-8"))
    not_object = F.array(F.lit("payload: body is not exactly one JSON object"))
    parts = [
        F.transform("missing_keys", lambda k: F.concat(k, F.lit(": required field missing or null"))),
        F.transform("unknown_keys", lambda k: F.concat(k, F.lit(": unknown field"))),
        F.transform("wrong_type", lambda k: F.concat(k, F.lit(": wrong JSON type"))),
    ]
    singles = []
    for f, lo, hi in contract.ID_LENGTHS:
        bound = f"at least {lo}" if hi is None else f"{lo} to {hi}"
        singles.append(F.when((F.col(f"_k_{f}") == "STRING") & ~F.col(f"{f}_ok"),
                              F.lit(f"{f}: length after trimming must be {bound} characters")))
    singles.append(F.when((F.col("_k_sensor_type") == "STRING") & ~F.col("type_ok"),
                          F.lit("sensor_type: must be one of " + ", ".join(contract.SENSOR_TYPES))))
    singles.append(F.when((F.col("_k_timestamp") == "STRING") & ~F.col("time_ok"),
                          F.lit("timestamp: not a valid ISO 8601 date-time")))
    parts.append(F.array_compact(F.array(*singles)))
    parts.append(F.transform("out_of_range", lambda k: F.concat(k, F.lit(": outside its inclusive range"))))
    body_errors = F.concat(*parts)
    return (F.when(~F.col("utf8_ok"), not_utf8)
            .when(~F.col("is_object"), not_object)
            .otherwise(body_errors))


_NUMBER = r"(?:0|-?[1-9][0-9]*)(?:\.[0-9]+)?"
_TIME = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-](?:0[0-9]|1[0-3]):[0-5][0-9])?"


def _ordinary_pattern() -> str:
    """One object of known keys, in any order, whose values need no special treatment."""
    plain = r"[ !#-\[\]-~\u00C0-\u024F]*"
    ids = "|".join(f for f in contract.TEXT_FIELDS if f != "timestamp")
    optional = "|".join(f for f in contract.MEASURE_FIELDS if f not in contract.REQUIRED_FIELDS)
    pairs = [rf'"(?:{ids})": ?"{plain}"', f'"timestamp": ?"{_TIME}"',
             f'"(?:{"|".join(contract.MEASURE_FIELDS)})": ?{_NUMBER}', f'"(?:{optional})": ?null']
    pair = f"(?:{'|'.join(pairs)})"
    return rf"^\{{{pair}(?:, ?{pair})*+\}}\z"


def _read_ordinary(payloads: DataFrame) -> DataFrame:
    """Add ``_r``: the typed reading of an ordinary message that meets the contract, else null."""
    text = F.col("value").cast("string")
    kinds = [f"{f} {'string' if f in contract.TEXT_FIELDS else 'double'}" for f in contract.ALL_FIELDS]
    df = _once(payloads, "_p", F.when(text.rlike(_ordinary_pattern()), F.from_json(text, ", ".join(kinds))))
    ids = [F.trim(f"_p.{f}").alias(f) for f in ("event_id", "plant_id", "sensor_id", "sensor_type")]
    time = F.col("_p.timestamp").try_cast("timestamp").alias("timestamp")
    df = _once(df, "_read", F.struct(*ids, time, *(F.col(f"_p.{f}") for f in contract.MEASURE_FIELDS))).drop("_p")
    fine = F.col("_read.timestamp").isNotNull() & F.col("_read.sensor_type").isin(*contract.SENSOR_TYPES)
    for f, lo, hi in contract.ID_LENGTHS:
        n = F.length(f"_read.{f}")
        fine = fine & (n >= lo if hi is None else n.between(lo, hi))
    for f, lo, hi, _ in contract.MEASURES:
        within = F.col(f"_read.{f}").between(lo, hi)
        fine = fine & (within if f in contract.REQUIRED_FIELDS else F.coalesce(within, F.col(f"_read.{f}").isNull()))
    return _once(df, "_r", F.when(fine, F.col("_read"))).drop("_read")


def validate(payloads: DataFrame, keep: tuple[str, ...] = ("message_id", "publish_time")) -> DataFrame:
    """Split decision for every message: ``valid``, ``errors`` and typed fields.

    Exactly one output row per input row; rejected rows carry null fields.
    """
    read = _read_ordinary(payloads)
    extra = [c for c in payloads.columns if c.startswith("_src_") and c not in keep]
    accepted = read.where("_r is not null").select(
        *keep, F.lit(True).alias("valid"), F.array().cast("array<string>").alias("errors"), "_r.*", *extra, "value")
    return accepted.unionByName(validate_each(read.where("_r is null").drop("_r"), keep))


def validate_each(payloads: DataFrame, keep: tuple[str, ...] = ("message_id", "publish_time")) -> DataFrame:
    """``validate`` with every check on every message."""
    df = checked(payloads)
    valid = (F.col("is_object") & F.col("schema_ok") & F.col("strings_ok") & F.col("type_ok")
             & F.col("time_ok") & F.col("ranges_ok"))
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    errors = F.when(F.col("valid"), F.array().cast("array<string>")).otherwise(error_list())
    typed = [F.when(F.col("valid"), c).alias(name) for name, c in typed_columns()]
    extra = [c for c in df.columns if c.startswith("_src_") and c not in keep]
    return df.select(*keep, "valid", errors.alias("errors"), *typed, *extra, "value")


def audit(payloads: DataFrame) -> DataFrame:
    """Table-wide audit: per field and rule (missing, below_min, above_max), the
    number of violating rows and of distinct messages among them."""
    df = with_fields(parse_bodies(payloads)).filter("is_object")
    entries = []
    for f in contract.REQUIRED_FIELDS:
        entries.append(F.when(~_present_col(f), F.struct(F.lit(f).alias("field"), F.lit("missing").alias("rule"))))
    for f, lo, hi, _ in contract.MEASURES:
        v = F.col(f"_j_{f}")
        entries.append(F.when(v < lo, F.struct(F.lit(f).alias("field"), F.lit("below_min").alias("rule"))))
        entries.append(F.when(v > hi, F.struct(F.lit(f).alias("field"), F.lit("above_max").alias("rule"))))
    v = df.select("message_id", F.explode(F.array_compact(F.array(*entries))).alias("x"))
    return v.groupBy(F.col("x.field").alias("field"), F.col("x.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("message_id").alias("messages"))
