"""The corpus operators applied to a folder of tables: one function of (spark, tables_dir) for each report."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.llm import (decontamination, html_text, lexical_search, license_scan, line_rules, manifest, near_duplicates,
                           packing, personal_data, quality_model, secret_scan, sharding, toxicity)
from voltwatch.llm.spans import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary() -> str:
    """The ranks file in the folder that TOKENIZER_DIR names, which holds the tokenizer's .json file too."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    scores = quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(3) != 1)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data, and how much of each kind."""
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[_count("spans", k) for k in base],
                        _digest(written(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = license_scan.find_licenses(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    scores = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(5) != 0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has secrets, and how many of each kind."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[_count("spans", k) for k in secret_scan.STRONG],
                        _digest(written(F.filter("spans", lambda s: s["kind"].isin(list(secret_scan.STRONG))))).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by shingles of two words."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"), shingle=2)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return packing.pack(_table(spark, tables_dir, "documents"), vocabulary())


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 shards of nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.shard_evenly(_table(spark, tables_dir, "documents"), 24, size)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every document passes the line rules, with the counts behind it."""
    return line_rules.clean_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree, and whether its proof still holds after some texts were altered.

    Of every fifth document, chosen by a checksum of its id, the text is shown in lower case when it is verified.
    """
    docs = _table(spark, tables_dir, "documents")
    record = lambda text: manifest.record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf = record(F.col("text"))
    found = manifest.build_manifest(docs, leaf, shown=F.when(_fold(5) == 0, record(lowered)))
    others = F.array_join(F.flatten(F.transform("path", lambda p: F.array(p["left"], p["right"]))), "")
    found = found.select("doc_id", "leaf", "subroot", "root", manifest.digest(others).alias("proof_sha256"),
                         manifest.folded(F.coalesce("shown", "leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
