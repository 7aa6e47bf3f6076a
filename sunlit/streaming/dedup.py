"""Streaming de-duplication by event id with state bounded by a watermark.

Per micro-batch: rows set aside for clock skew are skipped; each row gets the
watermark of its arrival instant (latest earlier event time minus the delay)
and is dropped when its event time is at or before it; of the rest, the
earliest arrival of each event id is kept unless an earlier batch already
kept that id.  A copy may carry a newer event time than the row that was kept, so
the watermark alone would not stop it: the ids of all kept rows are looked up in
the output itself.  Each batch adds its own files there and rewrites none, and of the
earlier ones only the id column is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from . import watermark
from .batches import with_batch_id


@dataclass
class DedupStream:
    out_dir: str
    key: str = "event_id"
    arrival: str = "received_at"
    event_time: str = "timestamp"
    delay_s: int = 1200
    max_skew_s: int = 900

    def state_path(self, batch_id: int) -> str:
        return f"{self.out_dir}/state/v{batch_id:09d}"

    @property
    def output_path(self) -> str:
        return f"{self.out_dir}/output"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        from ..sources.sinks import table_exists

        spark = batch.sparkSession
        prior_max, seen = None, None
        if batch_id > 0 and table_exists(spark, f"{self.state_path(batch_id - 1)}/meta"):
            prev = self.state_path(batch_id - 1)
            prior_max = spark.read.parquet(f"{prev}/meta").first().max_event_time
            if table_exists(spark, self.output_path):
                seen = self.read_output(spark).filter(F.col("batch_id") < batch_id).select(self.key)
        kept = batch.filter(~watermark.skewed(self.event_time, self.arrival, self.max_skew_s))
        prior = F.lit(prior_max).cast("timestamp") if prior_max is not None else None
        marked = watermark.with_watermark_before(kept, self.arrival, self.event_time, self.delay_s, prior)
        remaining = marked.filter(~F.coalesce(F.col(self.event_time) <= F.col("_wm"), F.lit(False))).drop("_wm")
        cols = remaining.columns
        first = remaining.groupBy(self.key).agg(F.min_by(F.struct(*cols), F.col(self.arrival)).alias("_r")) \
            .select("_r.*")
        if seen is not None:
            # Only ids of this batch leave the scan of the earlier ones.
            again = seen.join(first.select(self.key), self.key, "left_semi").distinct()
            first = first.join(again, self.key, "left_anti")
        (first.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.output_path))
        batch_max = kept.agg(F.max(self.event_time).alias("m")).first().m
        new_max = max([t for t in (prior_max, batch_max) if t is not None], default=None)
        spark.createDataFrame([(new_max,)], "max_event_time timestamp").write.mode("overwrite").parquet(f"{self.state_path(batch_id)}/meta")

    def read_output(self, spark) -> DataFrame:
        return spark.read.schema(with_batch_id(schemas.LANDED_READING)).parquet(self.output_path)
