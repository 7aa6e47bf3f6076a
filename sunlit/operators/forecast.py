"""Forecast a plant's next window from its own past.

The model has three parts, all learned from past windows: the usual course of a day over all
plants, each plant's size, and weights that combine the plant's last two windows with the
change that the day brings until the next one.  Weights are fitted with Huber's loss, because
faulty windows would dominate squared errors.  A model is three small tables in a folder; it
is applied as one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scoring import expected_power

#: A window counts as recent for this long.
RECENT_S = 3600
_CLEAR_SKY = 0.05  # MW added to both parts of a ratio, which is then stable at night
FEATURES = ("risen", "last", "potential", "potential_risen", "before", "usual", "usual_last")
_LAST_VALUE = [1.0 if name == "last" else 0.0 for name in FEATURES]


def _slot(time: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(time), F.lit(86400)) / 900).cast("int")


def with_past(metrics: DataFrame) -> DataFrame:
    """Add the plant's last window with readings (``past``) and the power before that one."""
    earlier = Window.partitionBy("plant_id").orderBy("bucket_start")
    last = F.struct("bucket_start", "avg_power_mw", "avg_ghi", "avg_module_temp_c")
    return metrics.withColumn("past", F.lag(last).over(earlier)).withColumn("power_before", F.lag("avg_power_mw", 2).over(earlier))


@dataclass
class PowerForecast:
    """``course`` has the mean power by quarter hour of the day (96 rows), ``sizes`` a factor by plant."""

    course: DataFrame
    sizes: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, metrics: DataFrame) -> PowerForecast:
        """Learn from window metrics.  Without any, the last value is the forecast."""
        spark = metrics.sparkSession
        course = metrics.groupBy(_slot(F.col("bucket_start")).alias("slot")).agg(F.avg("avg_power_mw").alias("usual"))
        overall = metrics.agg(F.avg("avg_power_mw")).first()[0]
        sizes = metrics.groupBy("plant_id").agg((F.avg("avg_power_mw") / F.lit(overall or 1.0)).alias("size"))
        model = cls(course, sizes, spark.createDataFrame([(_LAST_VALUE, 0.0)], "weights array<double>, offset double"))
        known = model._features(metrics).where("past is not null").select("avg_power_mw", *FEATURES)
        if known.limit(2 * len(FEATURES)).count() == 2 * len(FEATURES) and overall:
            vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
            fitted = LinearRegression(labelCol="avg_power_mw", loss="huber", epsilon=1.01, regParam=1e-4, maxIter=200).fit(vectors)
            row = ([float(w) for w in fitted.coefficients], float(fitted.intercept))
            model.weights = spark.createDataFrame([row], model.weights.schema)
        return model

    def save(self, folder: str) -> None:
        for name in ("course", "sizes", "weights"):
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PowerForecast:
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in ("course", "sizes", "weights")))

    def _features(self, metrics: DataFrame) -> DataFrame:
        """``FEATURES`` of each window, from earlier windows and the course of the day only."""
        usual = F.broadcast(self.course)  # 96 rows at most
        rows = with_past(metrics).join(self.sizes, "plant_id", "left")
        for name, time in (("usual", F.col("bucket_start")), ("usual_last", F.coalesce("past.bucket_start", "bucket_start"))):
            own = usual.select(F.col("slot").alias("_slot"), F.col("usual").alias("_usual"))
            rows = rows.join(own, _slot(time) == F.col("_slot"), "left").withColumn(name, F.coalesce("_usual", F.lit(0.0)) * F.coalesce("size", F.lit(1.0))).drop("_slot", "_usual")
        recent = F.unix_seconds("bucket_start") - F.unix_seconds("past.bucket_start") <= RECENT_S
        risen = F.least((F.col("usual") + _CLEAR_SKY) / (F.col("usual_last") + _CLEAR_SKY), F.lit(5.0))
        last = F.coalesce("past.avg_power_mw", "usual")
        potential = F.when(recent, expected_power(F.col("past.avg_ghi"), F.col("past.avg_module_temp_c"))).otherwise(0.0)
        return rows.withColumns({
            "last": last, "risen": last * risen, "potential": potential, "potential_risen": potential * risen,
            "before": F.when(recent, F.coalesce("power_before", last)).otherwise(0.0),
        })

    def forecast(self, metrics: DataFrame) -> DataFrame:
        """Add ``last_power_mw`` and ``predicted_power_mw`` (0 to 100); a window's own readings are not used."""
        weights, offset = self.weights.first()
        value = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(offset))
        bounded = F.greatest(F.least(value, F.lit(100.0)), F.lit(0.0))
        return self._features(metrics).select(*metrics.columns, F.col("past.avg_power_mw").alias("last_power_mw"), bounded.alias("predicted_power_mw"))
