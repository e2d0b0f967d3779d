"""Session-level helpers: storage roots and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Derived tables at or below this many rows are broadcast to every task; above it the
# join is left to Catalyst and AQE (sort-merge with skew splitting).
BROADCAST_MAX_ROWS = 2_000_000
# Plans whose estimated size is at most this many bytes are broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Rows that one task puts in order or holds in a hash table where ``dealt`` shares them out.
TASK_ROWS = 1_000_000

WAREHOUSE_CONF = "hirelake.warehouse"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    jsc = spark.sparkContext._jsc
    found = jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_folder(spark: SparkSession) -> str | None:
    """The folder ``spark.checkpoint.dir`` names, the same for every application, or None when unset.

    Spark's active checkpoint folder is a new one inside it for each application.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    active = checkpoint_dir(spark)
    return named or (active.rstrip("/").rpartition("/")[0] if active else None)


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder for stored tables.

    Taken from the ``hirelake.warehouse`` setting, else a ``hirelake`` folder inside
    ``spark.checkpoint.dir``, else one inside ``spark.sql.warehouse.dir``. When ``source_dir`` is given, each source data set gets its
    own sub-folder so that stored tables of different inputs never mix.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        shared = shared_folder(spark) or spark.conf.get("spark.sql.warehouse.dir")
        base = shared.rstrip("/") + "/hirelake"
    if source_dir is None:
        return base
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{os.path.basename(os.path.normpath(source_dir))}-{tag}"


def measured_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, which take at most ``max_bytes`` when written out as text.

    Only ``max_rows + 1`` rows are ever measured, so the check stays cheap on a big input.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and total <= max_bytes


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (plan statistics; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when the optimizer's size estimate is at most ``max_bytes``.

    Parquet-backed plans are estimated from file sizes, so a dimension read from storage is
    checked without running a job. Otherwise the plain DataFrame is returned and the join is
    left to Catalyst and adaptive execution (sort-merge with skew splitting, or a broadcast
    chosen at runtime from measured sizes).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def broadcast_if_few(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a materialised ``df`` for broadcast when its rows are few and take little room.

    For tables already stored by ``materialize`` (whose plan carries no size estimate),
    measuring at most ``max_rows + 1`` stored rows is the size check.
    """
    return F.broadcast(df) if measured_small(df, max_rows) else df


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of about ``rows`` rows, by ``columns`` in as many partitions as keep each near ``TASK_ROWS`` rows.

    Adaptive execution merges partitions by their compressed size. Ids and times compress well, so
    a task would get more and more rows of them as the input grows.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the rows in shared storage, cutting its lineage.

    Uses the session's reliable checkpoint folder when set, else a scratch table in the
    warehouse folder. Meant for small derived tables (one row per file or per extract) that
    several later joins use.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    import uuid
    path = f"{warehouse_root(spark)}/_scratch/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a derived table and mark it for broadcast when its row count is proven small.

    The count reads the stored rows, so it costs little once the table is materialised.
    """
    return broadcast_if_few(materialize(df), max_rows)
