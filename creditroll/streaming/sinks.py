"""Idempotent micro-batch sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from creditroll.jobs.outputs import Outputs
from creditroll.streaming.feeds import StreamOptions, start


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table partitioned by ``batch``. A retried batch overwrites its own partitions."""
    writer = df.withColumn("batch", lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy=[*partition_by, "batch"]
    )


def read_batches(out: Outputs, name: str, schema_ddl: str) -> DataFrame:
    """Read a table written by ``append_batch``, using the given schema plus the ``batch`` column."""
    return out.spark.read.schema(f"{schema_ddl}, batch long").parquet(out.path(name))


def start_upserts(
    aggregates: DataFrame,
    out: Outputs,
    name: str,
    keys: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting only the groups updated in each batch."""
    table = out.upsert_table(name, keys)
    table.create(
        out.spark.range(0).select(
            *[lit(None).cast(f.dataType).alias(f.name) for f in aggregates.schema]
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version > batch_id:
            # Spark commits a batch's state only when its rows are consumed, so a retried batch must be consumed too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id + 1)

    return start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out,
        name,
        options,
    )
