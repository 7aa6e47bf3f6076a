"""Expected power, anomaly rules and classification of window metrics.

Rules read the rounded window means: ``g`` = ``avg_ghi``, ``p`` =
``avg_power_mw``, ``t`` = ``avg_module_temp_c`` and ``e`` =
``predicted_power_mw``.  Every rule is a pair of Column expressions (fired,
score), so classification stays one projection inside whole-stage codegen.
Callers may replace the expected-power model and the ordered rule list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default thresholds and model coefficient.
THERMAL_THRESHOLD_C = 85.0
IRRADIANCE_MIN_GHI = 50.0
INVERTER_DEVIATION = 0.25
POWER_PER_GHI = 0.005          # MW per W/m2 at 25 degrees C
TEMP_COEFFICIENT = 0.004       # relative loss per degree above 25 C
REFERENCE_TEMP_C = 25.0

ANOMALY_TYPES = ("thermal_anomaly", "irradiance_drop", "inverter_failure", "none")


def _g() -> Column:
    return F.col("avg_ghi")


def _p() -> Column:
    return F.col("avg_power_mw")


def _t() -> Column:
    return F.col("avg_module_temp_c")


def _e() -> Column:
    return F.col("predicted_power_mw")


def derated_irradiance(ghi: Column | None = None, temp: Column | None = None) -> Column:
    """``g * (1 - max(t - 25, 0) * 0.004)``: irradiance after the heat loss."""
    ghi = _g() if ghi is None else ghi
    temp = _t() if temp is None else temp
    return ghi * (F.lit(1.0) - F.greatest(temp - REFERENCE_TEMP_C, F.lit(0.0)) * TEMP_COEFFICIENT)


def expected_power(ghi: Column | None = None, temp: Column | None = None, k: Column | float = POWER_PER_GHI) -> Column:
    """``max((g * k) * (1 - max(t - 25, 0) * 0.004), 0)`` in this operation order."""
    ghi = _g() if ghi is None else ghi
    temp = _t() if temp is None else temp
    kk = k if isinstance(k, Column) else F.lit(float(k))
    value = (ghi * kk) * (F.lit(1.0) - F.greatest(temp - REFERENCE_TEMP_C, F.lit(0.0)) * TEMP_COEFFICIENT)
    return F.when(ghi.isNull() | temp.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(value, F.lit(0.0)))


@dataclass(frozen=True)
class Rule:
    """One anomaly rule: its type name and Column expressions for fired and score.

    ``describe`` builds the alert text quoting the values the rule compared.
    """

    name: str
    fired: Column
    score: Column
    describe: Column


def _fmt(col: Column, decimals: int) -> Column:
    return F.format_string(f"%.{decimals}f", col)


def thermal_rule(threshold: float = THERMAL_THRESHOLD_C) -> Rule:
    g, p, t, e = _g(), _p(), _t(), _e()
    fired = F.coalesce(t > threshold, F.lit(False))
    excess = (t - threshold) / threshold
    score = F.when(excess > 1, F.lit(1.0)).otherwise(excess)  # keeps null, which marks a failure
    msg = F.concat(F.lit("thermal_anomaly: module temperature "), _fmt(t, 1),
                   F.lit(f" C above threshold {threshold:.1f} C"))
    return Rule("thermal_anomaly", fired, F.when(fired, score).otherwise(0.0), msg)


def irradiance_rule(min_ghi: float = IRRADIANCE_MIN_GHI) -> Rule:
    g, p, t, e = _g(), _p(), _t(), _e()
    fired = F.coalesce((g < min_ghi) & (p > 0), F.lit(False))
    score = F.least(F.lit(1.0) - g / max(min_ghi, 1.0), F.lit(1.0))
    msg = F.concat(F.lit("irradiance_drop: GHI "), _fmt(g, 2), F.lit(f" W/m2 below {min_ghi:.1f} W/m2 while power is "),
                   _fmt(p, 4), F.lit(" MW"))
    return Rule("irradiance_drop", fired, F.when(fired, score).otherwise(0.0), msg)


def inverter_rule(max_deviation: float = INVERTER_DEVIATION) -> Rule:
    g, p, t, e = _g(), _p(), _t(), _e()
    active = e.isNotNull() & (e > 0)
    deviation = F.abs(p - e) / F.when(active, e)
    fired = F.coalesce(active & (deviation > max_deviation), F.lit(False))
    msg = F.concat(F.lit("inverter_failure: power "), _fmt(p, 4), F.lit(" MW vs expected "), _fmt(e, 4),
                   F.lit(" MW, deviation "), _fmt(deviation * 100, 1), F.lit("%"))
    return Rule("inverter_failure", fired, F.when(fired, F.least(deviation, F.lit(1.0))).otherwise(0.0), msg)


def default_rules() -> list[Rule]:
    """Thermal, irradiance and inverter rules in tie-break order."""
    return [thermal_rule(), irradiance_rule(), inverter_rule()]


# A model maps window metrics to a predicted-power Column.
Model = Callable[[DataFrame], Column]


def builtin_model(df: DataFrame) -> Column:
    return expected_power()


def with_prediction(metrics: DataFrame, model: Model = builtin_model) -> DataFrame:
    return metrics.withColumn("predicted_power_mw", model(metrics))


def pick_anomaly(rules: Sequence[Rule]) -> Column:
    """``struct<score, order, name>`` of the winning rule.

    The highest score above 0 wins; on an exact tie the earlier rule wins
    because its ``order`` (minus its position) is larger.  The ``none`` entry
    (score 0, order 0) wins when nothing fires.
    """
    entries = [
        F.struct(F.when(r.fired & (r.score > 0), r.score).otherwise(F.lit(0.0)).cast("double").alias("score"),
                 F.lit(-(i + 1)).alias("order"), F.lit(r.name).alias("name"))
        for i, r in enumerate(rules)
    ]
    entries.append(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("order"), F.lit("none").alias("name")))
    return F.array_max(F.array(*entries))


def classify(metrics: DataFrame, rules: Sequence[Rule] | None = None,
             model: Model | None = builtin_model) -> DataFrame:
    """Predict power (``model=None`` keeps an existing prediction), run the
    rules in order and keep the winning type and score.  Normal windows stay,
    typed ``none`` with score 0."""
    scored = with_prediction(metrics, model) if model is not None else metrics
    best = pick_anomaly(list(rules) if rules is not None else default_rules())
    return (scored.withColumn("_best", best)
            .withColumn("anomaly_type", F.col("_best.name"))
            .withColumn("anomaly_score", F.col("_best.score"))
            .drop("_best"))


def rule_verdicts(metrics: DataFrame, rule: Rule) -> DataFrame:
    """Apply one rule: adds ``fired`` and ``score``."""
    return metrics.withColumn("fired", rule.fired).withColumn("score", rule.score.cast("double"))


def alerts(scored: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per fired rule per window, losing rules included, with a message."""
    rs = list(rules) if rules is not None else default_rules()
    verdicts = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), r.fired.alias("fired"), r.score.cast("double").alias("score"),
                 r.describe.alias("message"))
        for r in rs
    ])
    return (scored.select("plant_id", "bucket_start", F.inline(F.filter(verdicts, lambda v: v["fired"])))
            .select("plant_id", "bucket_start", "rule", "score", "message"))


def pandas_model(fn: Callable, name: str = "custom_model") -> Model:
    """Wrap a vectorised Python model as a Model.

    ``fn(ghi: pandas.Series, temp: pandas.Series) -> pandas.Series`` runs on
    Arrow batches inside the executors.  If a batch raises, rows are retried
    one at a time so only the failing rows get NaN (and then go to the
    dead-letter output under step ``score``).
    """
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def _predict(ghi, temp):
        try:
            out = pd.Series(fn(ghi, temp), index=ghi.index, dtype="float64")
        except Exception:
            values = []
            for a, b in zip(ghi, temp):
                try:
                    values.append(float(fn(pd.Series([a]), pd.Series([b])).iloc[0]))
                except Exception:
                    values.append(float("nan"))
            out = pd.Series(values, index=ghi.index, dtype="float64")
        return out

    _predict.__annotations__ = {"ghi": pd.Series, "temp": pd.Series, "return": pd.Series}
    predict = pandas_udf(_predict, "double")

    def model(df: DataFrame) -> Column:
        return predict(_g(), _t())

    model.__name__ = name
    return model


def _not_finite(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))


def score_failed(rules: Sequence[Rule]) -> Column:
    """True when the prediction, the score or that of a fired rule is missing, NaN or infinite."""
    failed = _not_finite(_e()) | _not_finite(F.col("anomaly_score"))
    for rule in rules:
        failed = failed | (F.coalesce(rule.fired, F.lit(False)) & _not_finite(rule.score.cast("double")))
    return failed


@contextmanager
def errors_as_null(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside give null where they would raise, as for a division by zero."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def classify_with_failures(metrics: DataFrame, rules: Sequence[Rule] | None = None,
                           model: Model = builtin_model) -> tuple[DataFrame, DataFrame]:
    """Classify and split: (scored windows, dead-letter rows of step ``score``).

    A window whose model or rules fail, or give no finite number, is not a metric; it
    goes to the dead-letter output with the aggregate as JSON.  The scored windows
    (one row each, not one per reading) are written once, so the model runs once.
    """
    from ..session import written_once
    from .deadletter import dead_letter_rows

    rules = list(rules) if rules is not None else default_rules()
    with errors_as_null(metrics.sparkSession):
        scored = written_once(classify(metrics, rules, model).withColumn("_failed", score_failed(rules)), "scored")
    good = scored.filter(~F.col("_failed")).drop("_failed")
    bad = scored.filter(F.col("_failed")).drop("_failed")
    dlq = dead_letter_rows(
        bad,
        payload=F.to_json(F.struct(*bad.columns)),
        errors=F.array(F.lit("predicted_power_mw: model or rules gave no finite value")),
        step="score",
        id_parts=[F.col("plant_id"), F.col("bucket_start").cast("string"), F.col("reading_count")],
    )
    return good, dlq
