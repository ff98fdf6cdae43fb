"""Intermediate results, stored in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ratewake.sources.folders import ManagedFolder
from ratewake.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A function that materializes a DataFrame as a table and reads it back.
Store = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    If none is configured, local mode uses a temporary folder that is deleted on exit. On a cluster
    this raises an error instead, because executors cannot access the driver's local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(
        spark, f"file:{tempfile.gettempdir()}", f"ratewake-{uuid.uuid4().hex}"
    )
    temp_folder.remove_on_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared root that is deleted when the application exits."""
    folder = ManagedFolder(
        spark, get_shared_root(spark), f"ratewake-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder.path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder if no output location is given."""
    return create_scratch_folder(spark) if out_dir is None else str(out_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that plans can reuse it without recomputation.

    Downstream reads benefit from column pruning, and Spark chooses join strategies based on the
    table's actual size.
    """
    return save_table(df, create_scratch_folder(df.sparkSession), "rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = ManagedFolder(
        spark, get_shared_root(spark), f"ratewake-{uuid.uuid4().hex}"
    )
    step_counter = count()
    try:
        yield lambda df: save_table(df, folder.path, f"step-{next(step_counter)}")
    finally:
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and ordering."""
    spark = df.sparkSession
    root = get_shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
