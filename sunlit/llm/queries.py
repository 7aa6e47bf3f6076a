"""Runs of the corpus operators over the stored tables: ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import align_tokens, alignment_digests, link_counts
from .byte_repeats import remove_repeated_bytes
from .decontaminate import remove_test_items
from .language import crc_part, fit_languages, identify_languages
from .licenses import scan_licenses
from .packing import pack_documents, piece_checksums
from .secrets import find_secrets
from .simhash import near_duplicates
from .storage import shared_folder
from .token_files import read_token_files, write_token_files
from .topk import top_products
from .word_repeats import remove_repeated_words


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus's token ids to wavelet files; per document, what the files hold."""
    folder = shared_folder(spark, "tokens")
    written = write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer("word_bpe_49k.json"))
    tokens = {r["partition"]: r["n"] for r in written.groupBy("partition").agg(F.sum("tokens").alias("n")).collect()}
    return read_token_files(spark, folder, tokens)


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words left after passages of 13 words held by earlier documents go."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept", r"[ \x09-\x0D]+", " "))
    return remove_repeated_words(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = table(spark, tables_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return top_products(vectors, vectors.where("id % 50 = 0"), 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = crc_part("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes left after strings of 400 bytes that occur twice go."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048: per piece, its place and the crc32 of its ids."""
    return piece_checksums(pack_documents(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json")))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and benchmark items that windows of 10 words share."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_test_items(docs, table(spark, tables_dir, "benchmark")).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most 3 bits, as components."""
    return near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the secrets in its text; a source is an owner and a document a repository.

    ``spans`` lists all as ``kind:start:end``, ``n_live`` counts those that look like
    credentials in use and not like copied examples.
    """

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = ("assign", "access", "hex")
    return find_secrets(table(spark, tables_dir, "documents"), "source", "doc_id").select(
        "row.doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two models line up in every document, and how common their links are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), pieces)
    return alignment_digests(aligned, link_counts(aligned)).select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
