"""Find licence notices by the Dice coefficient of word bigrams, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SPDX ids and the names that notices use.
LICENSES = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
]
#: Sentences that name a licence.
NOTICES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This file is distributed under the terms of the {}."]


def notice_templates() -> list[tuple[str, str]]:
    """(licence id, text) of every notice for every licence."""
    return [(key, notice.format(name)) for key, name in LICENSES for notice in NOTICES]


def normalized_words(text: Column) -> Column:
    """Words of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that a line or the whole text of each document states.

    A line or whole text with ``a`` distinct bigrams can reach the coefficient ``least`` only
    with templates of ``a * least / (2 - least)`` to ``a * (2 - least) / least`` bigrams, so
    others are never compared. Of several templates the most similar one counts, then the
    smaller licence id. Columns: ``doc_id``, ``licenses`` (sorted ids), ``license`` and
    ``similarity`` of the best match (null without one), ``n_notices``. Null and empty texts
    have none. Rows with equal ids count as one document, and null ids too.
    """
    spark = docs.sparkSession
    narrow, wide = least / (2 - least), (2 - least) / least
    known = spark.createDataFrame(templates or notice_templates(), "license string, notice string").withColumn("pairs", bigrams(normalized_words(F.col("notice"))))
    known = known.select("license", "notice", F.size("pairs").alias("template_size"), F.explode("pairs").alias("pair"))
    bounds = known.agg(F.min("template_size"), F.max("template_size")).first()
    fits = F.col("size").between(bounds[0] * narrow, bounds[1] * wide)

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = F.transform(F.split("text", "\n"), normalized_words)
    parts = ids.select("doc_id", F.posexplode(F.concat(lines, F.array(F.flatten(lines)))).alias("part", "words")).where(F.size("words") > bounds[0] * narrow)
    parts = parts.withColumn("pairs", bigrams(F.col("words"))).select("doc_id", "part", F.size("pairs").alias("size"), "pairs").where(fits)
    pairs = parts.select("doc_id", "part", "size", F.explode("pairs").alias("pair"))
    close = F.col("template_size").between(F.col("size") * narrow, F.col("size") * wide)
    shared = pairs.join(F.broadcast(known), "pair").where(close).groupBy("doc_id", "part", "size", "license", "notice", "template_size").agg(F.count("*").alias("n"))
    alike = shared.withColumn("similarity", 2 * F.col("n") / (F.col("size") + F.col("template_size"))).where(F.col("similarity") >= least)
    best = alike.groupBy("doc_id", "part").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("best"))
    found = best.groupBy("doc_id").agg(F.array_sort(F.collect_set("best.license")).alias("licenses"), F.min("best").alias("best"), F.count("*").alias("n_notices"))
    every = ids.select("doc_id").distinct()
    return every.join(found, every["doc_id"].eqNullSafe(found["doc_id"]), "left").select(
        every["doc_id"], F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.col("best.license").alias("license"), (-F.col("best.less")).alias("similarity"), F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )
