"""Size estimates and partition sizing based on Spark's query plan statistics."""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.creditroll.inputBytesPerTask"
# Compressed id lists grow to about 20x their stored size once they are exploded and sorted or hashed.
_DEFAULT_TASK_BYTES = 8 * 1024 * 1024
_MAX_TASKS = 100_000
_UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's inputs. The result is very large if Spark does not know the size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count for a fixed input size per task; ``None`` if the input is small or of unknown size."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_tasks = math.ceil(
        input_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )
    if (
        input_bytes >= _UNKNOWN_BYTES
        or num_tasks <= spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_tasks, max(_MAX_TASKS, get_shuffle_partitions(spark)))


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size to bound memory use per task."""
    num_partitions = estimate_task_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
