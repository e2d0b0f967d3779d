"""Data checks: each returns failure counts computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row ``failures``: distinct non-null values of ``column`` found in more than one row."""
    dupes = (df.where(F.col(column).isNotNull()).groupBy(column).count()
               .where(F.col("count") > 1))
    return dupes.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``(column_name, failures)``: NULL count per column, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures")


def check_report(table_name: str, df: DataFrame, unique: list[str], not_null: list[str]) -> DataFrame:
    """Failure counts of the unique and not-null checks of one table, one row per check."""
    parts = []
    for c in unique:
        parts.append(unique_failures(df, c).select(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit("unique").alias("check_name"), "failures"))
    if not_null:
        parts.append(not_null_failures(df, not_null).select(
            F.lit(table_name).alias("table_name"), "column_name",
            F.lit("not_null").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
