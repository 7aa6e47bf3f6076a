"""Prepare a corpus for training: each stage works on all that the one before it kept.

``STAGES`` lists (name, function); a function takes the session, the documents and the
folder of the tables. ``run`` writes every stage's result to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.llm.decontaminate import remove_test_items
from sunlit.llm.language import UNKNOWN, fit_languages, identify_languages
from sunlit.llm.packing import pack_documents
from sunlit.llm.queries import table, tokenizer
from sunlit.llm.simhash import near_duplicates
from sunlit.llm.storage import saved
from sunlit.llm.word_repeats import remove_repeated_words


def _with_text(columns: list[str], text: Column) -> list[Column]:
    """The document columns in their order, with a new text and its length."""
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return [new[c] if c in new else F.col(f"row.`{c}`") for c in columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter.

    Without any label to learn from, all texts with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = near_duplicates(docs, shingle=3, reach=3).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 13 words that an earlier document has; drop documents left empty."""
    found = remove_repeated_words(docs).where("n_removed < n_words")
    return found.select(*_with_text(docs.columns, F.col("kept")))


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of benchmark items; drop documents that are mostly such passages."""
    found = remove_test_items(docs, table(spark, tables_dir, "benchmark"))
    return found.where("not rejected").select(*_with_text(docs.columns, F.col("kept")))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as training sequences of up to 2048 ids."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("repeated_passages", without_repeats),
    ("decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
