"""Change data capture (CDC) helpers for merging edit logs into upsert tables.

An edit inserts, replaces or deletes a whole record. The latest edit by event time wins, regardless of arrival order.
Stored records retain their edit metadata and deletes remain as tombstones, so late and duplicate edits are safe.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from creditroll.operators.joins import filter_by_batch_keys
from creditroll.operators.ranking import latest_per_key
from creditroll.operators.reshape import union_by_name
from creditroll.operators.sieves import KeyBloomFilter
from creditroll.sources.upserts import UpsertTable

EDIT_ORDER = ("changed_at", "change_id")
EDIT_COLUMNS = (*EDIT_ORDER, "received_at", "change_type")


def is_delete() -> Column:
    """Return a predicate matching delete edits and stored tombstones."""
    return col("change_type").eqNullSafe("delete")


def get_latest_edits(edits: DataFrame, *keys: str) -> DataFrame:
    """Return the latest edit for each key."""
    return latest_per_key(edits, keys, EDIT_ORDER)


def apply_edits(records: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Return the records after applying the latest insert, update or delete for each key."""
    latest = get_latest_edits(edits, key)
    return records.join(latest, key, "left_anti").unionByName(
        latest.filter(~is_delete()).select(*records.columns)
    )


def init_table(table: UpsertTable, records: DataFrame) -> None:
    """Write the base snapshot for ``merge_edits``, unless the table already exists."""
    metadata_types = {
        "changed_at": "timestamp",
        "change_id": "long",
        "received_at": "timestamp",
        "change_type": "string",
    }
    table.create(
        records.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
        )
    )


def merge_edits(
    table: UpsertTable,
    edits: DataFrame,
    version: int | None = None,
    pruning_filter: Column | None = None,
) -> DataFrame:
    """Upsert and return the edits in a batch that are newer than the stored records.

    ``pruning_filter`` limits the table scan and must match the stored rows of every edited record.
    """
    version = table.version + 1 if version is None else version
    stored_edits = (
        table.read_with_replaced(version - 1)
        .filter(isnotnull("change_id"))
        .select(*table.keys, *EDIT_ORDER)
    )
    matching_edits = filter_by_batch_keys(
        stored_edits if pruning_filter is None else stored_edits.filter(pruning_filter),
        edits,
        *table.keys
    )
    # True sorts after false, so a stored edit takes precedence over a replayed duplicate.
    candidates = union_by_name(
        [
            edits.withColumn("stored", lit(False)),
            matching_edits.withColumn("stored", lit(True)),
        ]
    )
    latest = latest_per_key(candidates, table.keys, [*EDIT_ORDER, "stored"])
    return table.upsert(latest.filter(~col("stored")).drop("stored"), version)


def read_active_records(
    table: UpsertTable,
    version: int | None = None,
    key_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Read the non-deleted records, optionally pruned by a Bloom filter."""
    return table.read(version, key_filter).filter(~is_delete())


def batch_by_arrival_time(edits: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield the edits in up to ``num_batches`` equal intervals of arrival time, earliest first."""
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival = edits.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_arrival is None:
        return
    interval = (max_arrival - min_arrival) // num_batches + 1
    for start in range(min_arrival, max_arrival + 1, interval):
        start_ts = timestamp_micros(lit(start))
        end_ts = timestamp_micros(lit(start + interval))
        yield edits.filter(
            (col("received_at") >= start_ts) & (col("received_at") < end_ts)
        )
