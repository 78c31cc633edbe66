"""Working storage that outlives any executor: new folders under the cluster's ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from creditroll.sources import files
from creditroll.sources.parquet import store

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FINISHED_MARKER = "_DONE"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="creditroll-"))
    return context.getCheckpointDir()


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a path under the shared root that is unique across runs."""
    return f"{get_shared_root(spark)}/creditroll/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = unique_folder_path(spark, label)
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a temporary shared table.

    Unlike cached blocks, the table survives executor loss. Downstream steps benefit from column pruning,
    and Spark plans their joins using the table's actual size.
    """
    return store(df, f"{create_temporary_folder(df.sparkSession, label)}/rows")


def get_or_compute_table(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a completed Parquet table under ``folder``, computing it only if none exists.

    Each attempt writes a new subfolder, then a completion marker, so partial output is never read and nothing is deleted.
    """
    for attempt in files.list_child_names(spark, folder):
        if files.exists(spark, f"{folder}/{attempt}/{_FINISHED_MARKER}"):
            return f"{folder}/{attempt}"
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    compute().write.parquet(path)
    files.write_marker(spark, f"{path}/{_FINISHED_MARKER}")
    return path


class RollingTable:
    """Intermediate table for iterative jobs. Each version is deleted once the next is written, and the last on exit."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._held = ExitStack()

    def __enter__(self) -> "RollingTable":
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may be derived from the current one."""
        spark, previous_stack, self._held = df.sparkSession, self._held, ExitStack()
        with previous_stack:
            folder = self._held.enter_context(
                files.scratch_folder(spark, unique_folder_path(spark, self._label))
            )
            return store(df, f"{folder}/rows")
