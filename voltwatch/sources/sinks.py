"""Sinks of the jobs: idempotent appends, atomic replacement, full reloads.

Paths may be on any Hadoop-compatible file system; directory operations go
through the JVM's Hadoop FileSystem so they behave the same on a cluster's
shared storage and on a local disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Small text file contents, or None when absent."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_once(spark: SparkSession, path: str, value: str) -> bool:
    """Creates the small text file ``path`` holding ``value`` unless it
    exists; returns whether it was created.  The file appears whole: it is
    written under a temporary name and renamed, and nothing is overwritten."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(value.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, hpath))


def write_pointer(spark: SparkSession, folder: str, value: str) -> None:
    """Points ``folder`` at ``value`` by adding a new pointer file whose name
    sorts after every earlier one; readers take the last.  Nothing is
    overwritten or deleted, so a reader sees either the old or the new
    pointer, never a partial one."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_once(spark, f"{folder.rstrip('/')}/{name}", value)


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The value of the newest pointer in ``folder``, or None."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if not st.getPath().getName().endswith(".tmp"))
    if not names:
        return None
    return read_text(spark, f"{folder.rstrip('/')}/{names[-1]}")


def not_stored(df: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``key`` isn't in ``stored``; a key with a null part can be stored too."""
    stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in key]).distinct()
    return df.join(stored, [df[k].eqNullSafe(stored[f"_stored_{k}"]) for k in key], "left_anti")


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> int:
    """Appends the rows of ``df`` whose ``key`` is not yet stored at ``path``.

    Re-running a job over the same input therefore adds nothing.  Returns
    the number of rows written.  ``df`` is written once: it is checkpointed
    before the count and the write.
    """
    spark = df.sparkSession
    from voltwatch.session import checkpoint_root
    checkpoint_root(spark)
    fresh = df
    if path_exists(spark, path):
        fresh = not_stored(df, spark.read.parquet(path), key)
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return n


def replace_versioned(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version under ``root`` and then switches the
    ``CURRENT`` pointer to it.  Readers never see a half-written version;
    old versions stay until an operator removes them."""
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(f"{root.rstrip('/')}/{version}")
    write_pointer(df.sparkSession, f"{root.rstrip('/')}/CURRENT", version)
    return version


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version under ``root``, or None when there is none."""
    version = read_pointer(spark, f"{root.rstrip('/')}/CURRENT")
    if not version:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{version.strip()}")


def numeric_nulls_to_zero(df: DataFrame) -> DataFrame:
    """Nulls in numeric columns become 0; text is left as it is."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    return df.na.fill(0, subset=numeric)


def reload_table(df: DataFrame, target: str, jdbc: dict | None = None) -> None:
    """Empties the serving table and loads ``df`` into it.

    With ``jdbc`` options (url, dbtable, user, ...) the table is truncated
    rather than dropped, keeping its definition.  Otherwise ``target`` is a
    folder of versions: the rows become a new version and the pointer moves
    to it (read with ``read_current``), so readers switch from the old
    contents to exactly the new rows at once.
    """
    if jdbc:
        options = {"batchsize": "50000"} | jdbc
        df.write.mode("overwrite").option("truncate", "true").options(**options).format("jdbc").save()
    else:
        replace_versioned(df, target)


def append_jdbc(df: DataFrame, options: dict, key: list[str], batch_size: int = 50_000) -> int:
    """Appends the rows of ``df`` whose ``key`` the existing JDBC table lacks; returns their number."""
    from voltwatch.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    stored = df.sparkSession.read.format("jdbc").options(**options).load()
    fresh = not_stored(df, stored, key).checkpoint(eager=True)
    fresh.write.mode("append").format("jdbc").option("batchsize", str(batch_size)).options(**options).save()
    return fresh.count()
