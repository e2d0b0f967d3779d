"""Tables that grow load by load.

Each load is a folder of its own under the table's, named by its id. It counts once Spark has marked
it as complete, so a load that stopped midway is invisible, and running it again under the same id
replaces what it left instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .warehouse import exists


def append_load(rows: DataFrame, path: str, load: str) -> DataFrame:
    """Add ``rows`` to the table at ``path`` unless the load is there already; returns the load's stored rows."""
    folder = f"{path}/load={load}"
    if not exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all complete loads."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/load=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [f.getPath().getParent().toString() for f in found]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
