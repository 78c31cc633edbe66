"""Helpers for reading feeds and starting the streaming queries that consume them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from creditroll.jobs.outputs import Outputs
from creditroll.operators.sizes import estimate_input_bytes, get_shuffle_partitions
from creditroll.sources import files
from creditroll.sources.parquet import store
from creditroll.sources.workspace import materialize

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_REPLAY_FILE_BYTES = 2 * 1024 * 1024
_LOG_FILE = "log_file"
_FILE_METADATA_FIELDS = ("path", "size", "modification_time")


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state settings for a streaming job.

    ``interval`` is a trigger interval such as ``"5 minutes"``; without one, the job stops once it has caught up.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first start.
    """

    interval: str | None = None
    state_partitions: int | None = None


CATCH_UP = StreamOptions()


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**files.file_stream_options(files_per_batch))
        .parquet(folder)
    )


def replay(log: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Replay an archived log as a multi-batch stream to backfill a job. The jobs do not depend on row order.

    Rows are staged in ``folder`` with a hash of their source file's path, size and modification time. Later calls
    stage only new or modified files. A modified file is restaged in full, since the jobs ignore duplicates.
    """
    spark = log.sparkSession
    tagged_log = log.withColumn(
        _LOG_FILE,
        xxhash64(*[f"_metadata.file_{field}" for field in _FILE_METADATA_FIELDS]),
    )
    committed_paths = list(
        takewhile(
            lambda path: files.exists(spark, f"{path}/_READY"),
            (f"{folder}/{n}" for n in count()),
        )
    )
    if committed_paths:
        staged_files = (
            spark.read.schema(tagged_log.schema)
            .parquet(*committed_paths)
            .select(_LOG_FILE)
            .distinct()
        )
        tagged_log = tagged_log.join(
            materialize(staged_files, "landed-files"), _LOG_FILE, "left_anti"
        )

    files_per_batch = min(
        estimate_input_bytes(log) // (num_batches * _REPLAY_FILE_BYTES) + 1,
        get_shuffle_partitions(spark),
    )
    if not committed_paths or not tagged_log.isEmpty():
        store(
            tagged_log.repartition(num_batches * files_per_batch),
            f"{folder}/{len(committed_paths)}",
        )
        files.write_marker(spark, f"{folder}/{len(committed_paths)}/_READY")
    return read_feed(spark, f"{folder}/*", log.schema, files_per_batch)


def for_each_materialized_batch(
    stream: DataFrame,
    out: Outputs,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Write each micro-batch to a staging table and pass that table to ``process_batch``.

    The batch can then be read repeatedly without rerunning the stream's stateful operators. Its joins are also
    planned using its actual size and adaptive query execution, which Spark does not do within a stateful stream.
    """

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        out.store(f"_staging/{name}", batch_df)
        process_batch(out.read(f"_staging/{name}", batch_df.schema), batch_id)

    return stream.writeStream.foreachBatch(stage_and_process)


def start(
    writer: DataStreamWriter, out: Outputs, name: str, options: StreamOptions
) -> StreamingQuery:
    """Start or resume a streaming query, using RocksDB unless the session configures another state store."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    state_settings = {
        _STATE_STORE_SETTING: out.spark.conf.get(_STATE_STORE_SETTING, None)
        or _ROCKSDB,
        "spark.sql.shuffle.partitions": str(
            options.state_partitions or get_shuffle_partitions(out.spark)
        ),
    }
    with _override_settings(out.spark, state_settings):
        return (
            writer.option("checkpointLocation", out.path(f"_checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored immediately."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
