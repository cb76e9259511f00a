"""From raw documents to packed training sequences, in stages that are written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.llm import decontamination, line_rules, near_duplicates, packing, secret_scan
from voltwatch.llm.reports import vocabulary
from voltwatch.llm.storage import divided, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _rows(docs: DataFrame) -> DataFrame:
    """The text, and all else that a document keeps as one value that operators pass through."""
    return docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text")


def _documents(found: DataFrame) -> DataFrame:
    return found.select("doc.doc_id", F.col("clean_text").alias("text"), "doc.lang", "doc.source",
                        F.char_length("clean_text").cast("long").alias("n_chars"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail, and documents that lose too much or fail as a whole."""
    found = line_rules.clean_lines(_rows(docs), id_col="doc")
    # A filter doesn't move below explode; it would repeat the work on each text's words there.
    return _documents(found.select("*", F.explode(F.array("kept")).alias("stays")).where("stays"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Ids may be missing or repeated, so a row is known by its place in the files
    that ``docs`` is read from.  Rows from elsewhere are written down first.
    """
    if not docs.inputFiles():
        docs = stored(docs.select(COLUMNS), "documents")
    files = docs.select(F.col("_metadata.file_path").alias("path")).distinct()  # a row for each file
    placed = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    file = F.row_number().over(Window.orderBy("path")).cast("long")
    rows = placed.join(F.broadcast(files.select("path", file.alias("file"))), "path").withColumn(
        "row", F.shiftleft("file", 40) + F.col("place")).select("row", *COLUMNS)
    groups = near_duplicates.find_near_duplicates(rows, id_col="row").select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = stored(rows.select("row", "doc_id").join(groups, "row"), "groups")
    kept = groups.groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    surplus = stored(groups.select("row").join(kept, "row", "left_anti"), "surplus")
    some, others = divided(rows, F.col("row"), surplus, "row")
    return some.join(surplus, "row", "left_anti").unionByName(others).select(COLUMNS)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that hold nothing else."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(_rows(docs), benchmark, id_col="doc", clean=True)
    return _documents(found.where("n_hit = 0 or n_hit < n_words"))


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.redacted(docs, secret_scan.find_secrets(docs)).select(
        "doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document's tokens a place in a training sequence; ``ids`` are little-endian 32-bit numbers."""
    return packing.pack(docs, vocabulary(), keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_removal),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
