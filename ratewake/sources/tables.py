"""Named Parquet tables in a library folder, fully overwritten on each write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewake.sources.folders import child_path


def save_table(
    df: DataFrame, library: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``<library>/<name>`` with ``df`` and read it back.

    The ``partition_by`` columns enable partition pruning and appear last in the returned schema.
    """
    path = child_path(library, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, library: str, name: str) -> DataFrame:
    """Read a table stored by ``save_table``."""
    return spark.read.parquet(child_path(library, name))
