"""Block-wise corpus processing for operators that emit a key every few bytes of text.

Shuffling one row per key would move several times more data than the text itself. Instead, each block (a few
megabytes) pre-aggregates its keys and packs them into one row per key range. This also limits skew: even a hot key is
shuffled at most once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from creditroll.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from creditroll.llm.corpus import doc_id, add_package_to_worker_path, utf8_bytes
from creditroll.llm.texts import binary_array, raw_bytes
from creditroll.operators.sizes import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
TRIMMED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ROW_OVERHEAD_BYTES = 32
_MAX_BLOCKS_PER_TASK = 64


class Block:
    """The documents of one block, concatenated in a deterministic order."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["block"][0].as_py()
        self.doc_ids = table["doc_id"].combine_chunks()
        self.data, self.offsets = raw_bytes(table["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the block-local row index of the document containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ranks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ID of the document containing each byte position, filling null IDs so that they sort last."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.rows_at(positions)
        ]

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the spans and merge overlapping or adjacent ones within each document."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_start = changes(self.rows_at(starts))
        is_start[1:] |= starts[1:] > ends[:-1]
        return starts[is_start], ends[run_offsets(is_start)[1:] - 1]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return each document with the spans removed, in ``TRIMMED_SCHEMA``. Spans may overlap or be unsorted."""
        starts, ends = self.merged(starts, ends)
        rows = self.rows_at(starts)
        span_offsets = np.searchsorted(rows, np.arange(len(self.offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], ends - self.offsets[rows]], ["start", "end"]
        )
        run_lengths = np.diff(
            np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
            )
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": binary_array(
                    kept_bytes,
                    self.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


@dataclass(frozen=True)
class Blocks:
    """Documents hashed evenly into ``count`` blocks across ``tasks`` partitions, processed one block at a time.

    The texts are shuffled only once, no matter how many times they are read.
    """

    rows: DataFrame
    count: int
    tasks: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Assign documents to blocks by a hash of ID and text, to avoid skew from one source or duplicate group."""
        add_package_to_worker_path(docs.sparkSession)
        df = docs.select(doc_id(), utf8_bytes())
        total_bytes = (
            df.agg(F.sum(length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_blocks = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / block_bytes),
        )
        n_tasks = max(
            get_shuffle_partitions(docs.sparkSession), n_blocks // _MAX_BLOCKS_PER_TASK
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        return cls(
            df.withColumn("block", block_id).repartition(n_tasks, "block"),
            n_blocks,
            n_tasks,
            total_bytes,
        )

    def poll(
        self,
        map_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Compute a corpus-wide value for each key of each block. Decode the result with ``read_responses``.

        ``map_fn(block)`` returns sorted, uniformly distributed ``uint64`` keys and a row of ``int64`` values per key.
        ``reduce_fn(keys, values, block_ids)`` gets all blocks' entries in a key range and returns one ``int64`` each.
        """
        range_starts = np.arange(self.count, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.count
        )

        def build_requests(table: pa.Table) -> pa.Table:
            block = Block(table)
            keys, values = map_fn(block)
            key_ranges = np.searchsorted(range_starts, keys, "right")
            range_offsets = run_offsets(changes(key_ranges))
            return pa.table(
                {
                    "key_range": key_ranges[range_offsets[:-1]],
                    "block": np.full(len(range_offsets) - 1, block.number),
                    "keys": binary_array(keys, range_offsets),
                    "facts": binary_array(values, range_offsets),
                }
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            keys, offsets = raw_bytes(requests["keys"].combine_chunks())
            keys, offsets = keys.view(np.uint64), offsets // 8
            values = (
                raw_bytes(requests["facts"].combine_chunks())[0]
                .view(np.int64)
                .reshape(len(keys), -1)
            )
            results = reduce_fn(
                keys,
                values,
                requests["block"].to_numpy()[offsets_to_segment_ids(offsets)],
            )
            return requests.select(["key_range", "block"]).append_column(
                "answers", binary_array(results, offsets)
            )

        requests_df = self.rows.groupBy("block").applyInArrow(
            build_requests, "key_range long, block long, keys binary, facts binary"
        )
        by_range = requests_df.repartition(self.tasks, "key_range").groupBy("key_range")
        return by_range.applyInArrow(
            build_responses, "key_range long, block long, answers binary"
        )

    def combine(
        self,
        other_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on the ``block`` column and apply ``func`` to each block and its matching rows."""
        cogrouped = self.rows.groupBy("block").cogroup(
            other_df.repartition(self.tasks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(Block(left), right), schema
        )


def read_responses(responses: pa.Table) -> np.ndarray:
    """Decode the ``Blocks.poll`` responses for one block, in the order of the block's keys."""
    return raw_bytes(responses.sort_by("key_range")["answers"].combine_chunks())[
        0
    ].view(np.int64)
