"""Hash bucketing for looking up a small set of ids without a full table scan.

Rows are stored sorted by a hash of their id. Each Parquet row group then covers few buckets, so a filter
on a batch's buckets skips the other row groups through predicate pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

BUCKET_COLUMN = "id_bucket"

_NUM_BUCKETS = 1 << 20
_MAX_FILTER_BUCKETS = 20_000


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket column used as the sort key on write."""
    return df.withColumn(BUCKET_COLUMN, pmod(F.hash(key), lit(_NUM_BUCKETS)))


def build_bucket_filter(batch: DataFrame) -> Column:
    """Build a predicate matching the batch's buckets, or all rows if there are too many buckets to list."""
    buckets = [
        row[BUCKET_COLUMN]
        for row in batch.select(BUCKET_COLUMN).distinct().take(_MAX_FILTER_BUCKETS + 1)
    ]
    if not buckets or len(buckets) > _MAX_FILTER_BUCKETS:
        return lit(bool(buckets))
    return expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})")
