"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at the local maxima of a rolling gear hash. Each boundary depends only on the few dozen
bytes around it, so an insertion affects only nearby boundaries. Compared with a bit-mask condition, local maxima
produce far fewer long chunks in which a short duplicate passage would go undetected (Bjørner, Blass and
Gurevich, 2010). Chunks are compared by a 128-bit digest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from creditroll.llm.arrays import (
    changes,
    mix64,
    reduce_per_run,
    ranges,
    sliding_reduce,
    restore_order,
)
from creditroll.llm.blocks import (
    BLOCK_BYTES,
    TRIMMED_SCHEMA,
    Block,
    Blocks,
    read_responses,
)

# The 16-bit hash shifts left one bit per byte, so it depends only on the last 16 bytes.
_GEAR_WINDOW = 16
_GEAR = mix64(np.arange(256)).astype(np.uint16)
_MAX_UTF8_CHAR_BYTES = 4


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte by repeatedly doubling the window."""
    hashes, window_size = _GEAR[data], 1
    while window_size < _GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks averaging ``2 * radius + 1`` bytes, or about ``max_bytes`` if the hash has no peak."""

    radius: int = 20
    max_bytes: int = 256

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk offsets for concatenated texts. No chunk spans two texts or splits a UTF-8 character."""
        hashes, radius = gear_hashes(data), self.radius
        window_max = sliding_reduce(np.maximum, hashes, radius)
        neighbour_max = np.maximum(window_max[: -radius - 1], window_max[radius + 1 :])
        peaks = np.flatnonzero(hashes[radius:-radius] > neighbour_max) + radius
        rows = np.searchsorted(offsets, peaks, "right")
        is_interior = (peaks - offsets[rows - 1] >= radius + _GEAR_WINDOW) & (
            offsets[rows] - peaks > radius
        )
        bounds = np.union1d(peaks[is_interior], offsets)

        n_forced = (np.diff(bounds) - 1) // self.max_bytes
        splits = np.append(
            peaks[is_interior],
            np.repeat(bounds[:-1], n_forced) + ranges(1, n_forced) * self.max_bytes,
        )
        for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
            splits -= (data[splits] & 0xC0) == 0x80
        return np.union1d(splits, offsets)


def remove_repeated_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    min_passage_bytes: int = 64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from each document, returning ``doc_id, n_bytes, spans, kept, n_chunks``.

    A chunk is a duplicate if it also occurs in a document with a smaller ID, or earlier in the same text. A run of
    duplicates is removed only if at least ``min_passage_bytes`` of it come from a single source document, which
    preserves common phrases that happen to be adjacent. ``spans`` holds the removed byte ranges, and ``kept`` holds
    the remaining text as valid UTF-8.

    Returns one row per input row. Null or empty texts have no chunks, and long texts are never truncated. Null IDs
    sort last. Rows that share an ID, including duplicate rows, are not deduplicated against each other. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    def get_first_occurrences(block: Block) -> tuple[np.ndarray, np.ndarray]:
        chunks = _Chunks(block, chunker)
        first = chunks.order[chunks.is_new]
        return chunks.high[first], np.column_stack(
            [chunks.low[first], block.ranks_at(chunks.starts[first])]
        )

    def deduplicate_block(block: Block, responses: pa.Table) -> pa.Table:
        chunks = _Chunks(block, chunker)
        rows = block.rows_at(chunks.starts)
        source_ids = restore_order(
            read_responses(responses)[np.cumsum(chunks.is_new) - 1], chunks.order
        )
        seen_in_text = restore_order(
            ~(chunks.is_new | changes(rows[chunks.order])), chunks.order
        )
        duplicates = np.flatnonzero(
            seen_in_text | (source_ids < block.ranks_at(chunks.starts))
        )

        run_ids = np.cumsum(
            changes(duplicates - np.arange(len(duplicates)), rows[duplicates])
        )
        duplicates = duplicates[np.lexsort([source_ids[duplicates], run_ids])]
        starts = chunks.starts[duplicates]
        ends = chunks.ends[duplicates]
        bytes_per_source = reduce_per_run(
            np.add, ends - starts, changes(run_ids, source_ids[duplicates])
        )
        should_remove = (
            reduce_per_run(np.maximum, bytes_per_source, changes(run_ids))
            >= min_passage_bytes
        )
        n_chunks = np.bincount(rows, minlength=len(block.doc_ids))
        return block.without(starts[should_remove], ends[should_remove]).append_column(
            "n_chunks", pa.array(n_chunks)
        )

    blocks = Blocks.of(docs, block_bytes)
    return blocks.combine(
        blocks.poll(get_first_occurrences, _min_rank_per_digest),
        deduplicate_block,
        f"{TRIMMED_SCHEMA}, n_chunks long",
    )


class _Chunks:
    """A block's chunks and the high and low 64 bits of their digests.

    ``order`` sorts the chunks by digest, and ``is_new`` marks the first occurrence of each digest in that order.
    """

    def __init__(self, block: Block, chunker: Chunker) -> None:
        bounds = chunker.cuts(block.data, block.offsets)
        self.starts, self.ends = bounds[:-1], bounds[1:]
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, block.pieces(self.starts, self.ends))),
            np.uint64,
        )
        self.high = digests[::2]
        self.low = digests[1::2].view(np.int64)
        self.order = np.lexsort([self.low, self.high])
        self.is_new = changes(self.high[self.order], self.low[self.order])


def _min_rank_per_digest(
    high: np.ndarray, facts: np.ndarray, _blocks: np.ndarray
) -> np.ndarray:
    low, ranks = facts.T
    order = np.lexsort([low, high])
    return restore_order(
        reduce_per_run(np.minimum, ranks[order], changes(high[order], low[order])),
        order,
    )
