"""What several operations share: word counts, stored intermediates and code for the workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Spark removes the shuffle files of a query when it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shared: set[str] = set()


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application.

    Workers then import it as any module, so what a module caches lasts from task to task.
    """
    app = spark.sparkContext.applicationId
    if app in _shared:
        return
    root = Path(__file__).parents[1]
    path = os.path.join(tempfile.mkdtemp(prefix="hirelake-package-"), f"{root.name}.zip")
    with zipfile.ZipFile(path, "w") as z:
        for p in sorted(root.rglob("*.py")):
            z.write(p, p.relative_to(root.parent))
    spark.sparkContext.addPyFile(path)
    _shared.add(app)


def blocks_for(rows: int, most: int = 100_000) -> int:
    """Bits that number enough blocks to hold about ``most`` of ``rows`` rows each."""
    return max(1, (rows // most).bit_length())


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared folder for intermediates; one of this machine's own only where none is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="hirelake-checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Compute ``df`` into a Parquet table in the shared checkpoint folder, and read that.

    Against ``stored``, later steps read only the columns they use, and the shuffle files behind
    ``df`` are removed at once. Column names must differ by more than case.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``keys`` names by ``doc_id`` and ``digest`` (``xxhash64`` of the text).

    Each is one row with the struct ``doc`` of all its columns and the further columns of ``keys``.
    Repeated rows become one.
    """
    # Both sides get plain keys without nulls, so that texts are shuffled once for both steps.
    key = ["key_id", "key_null", "key_digest"]
    plain = lambda doc_id, digest: {"key_id": F.coalesce(doc_id, F.lit(0)), "key_null": F.isnull(doc_id), "key_digest": digest}
    named = keys.withColumns(plain(F.col("doc_id"), F.col("digest"))).drop("doc_id", "digest").dropDuplicates(key)
    rows = docs.select(F.struct(*docs.columns).alias("doc")).withColumns(plain(F.col("doc.doc_id"), F.xxhash64("doc.text")))
    return rows.dropDuplicates(key).join(named, key).drop(*key)
