"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of the minimum match length. Identical windows must be co-located in one shard without
shuffling a row for every byte of the corpus. Each window is therefore keyed by its *anchor* (minimizer), the minimum
hash of its half-length substrings. Identical windows have the same anchor, and adjacent windows usually do too.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate and is not shuffled.
2. Assign each remaining anchor to a shard, and shuffle consecutive windows for the same shard as one piece of text.
3. Build a suffix array over each shard's pieces. Identical windows are adjacent and detected by common prefix length.
4. Shuffle the duplicate spans back to their source blocks and remove them.

Hashes are used only for partitioning. Duplicates are detected by comparing bytes.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditroll.llm.arrays import (
    changes,
    mix64,
    factorize,
    reduce_per_run,
    ranges,
    run_offsets,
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
from creditroll.llm.suffix_array import common_prefix_lengths, suffix_array
from creditroll.llm.texts import HASH_BASE, raw_bytes, valid_window_mask, rolling_hashes

# A span's origin is the start offset of the piece it was found in. A row with a null length is a reference: another
# occurrence of that piece under the same document id, to which the same spans apply.
_SPAN_SCHEMA = "block long, start long, length long, origin long"
_PIECE_SCHEMA = f"shard long, {_SPAN_SCHEMA}, rank long, piece binary"

_SHARDS_PER_BLOCK = 4
_LOW_FREQUENCY_THRESHOLD = 256
_HASH_BATCH_SIZE = 1 << 15
# Sentinel values returned for an anchor in place of a shard id.
_UNIQUE, _HOT = -1, -2


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_occurrences: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings that occur in an earlier document and return ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
    id. Matches are found in the original input and never cross document boundaries. ``spans`` holds the maximal
    removed byte ranges, and ``kept`` holds the remaining bytes, which may include partial characters. An anchor that
    occurs more than ``hot_occurrences`` times (by default, enough to fill one shard's share of the corpus) is a hot
    key, and its windows are distributed across all shards. Neither this nor ``block_bytes`` affects the result.

    Each input row produces one output row. Null text is treated as empty, and texts are never truncated. Null ids
    sort last. Rows with the same id, including duplicate rows, are not deduplicated against each other. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    blocks = Blocks.of(docs, block_bytes)
    n_shards = blocks.count * _SHARDS_PER_BLOCK
    hot_occurrences = hot_occurrences or max(
        blocks.n_bytes // (n_shards * min_bytes), _LOW_FREQUENCY_THRESHOLD
    )

    def count_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, anchors = _find_anchor_runs(block, min_bytes)
        # Periodic text has the same anchor throughout, so count a long run as multiple occurrences.
        return np.unique(
            np.repeat(anchors, (ends - starts - 1) // min_bytes + 1), return_counts=True
        )

    def assign_shards(
        anchors: np.ndarray, payloads: np.ndarray, source_blocks: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(anchors)
        anchors = anchors[order]
        counts = payloads[order, 0]
        is_run_start = changes(anchors)
        totals = reduce_per_run(np.add, counts, is_run_start)
        # A low-frequency passage's anchors occur in the same blocks. Sharding by those blocks avoids fragmenting it.
        source_hashes = reduce_per_run(
            np.add, mix64(source_blocks[order]) * counts.astype(np.uint64), is_run_start
        )
        shards = (
            np.where(totals <= _LOW_FREQUENCY_THRESHOLD, source_hashes, anchors)
            % np.uint64(n_shards)
        ).astype(np.int64)
        return restore_order(
            np.select([totals == 1, totals > hot_occurrences], [_UNIQUE, _HOT], shards),
            order,
        )

    def split_into_pieces(block: Block, mail: pa.Table) -> pa.Table:
        return _assign_pieces_to_shards(
            block, read_responses(mail), min_bytes, n_shards
        )

    pieces = blocks.combine(
        blocks.poll(count_anchors, assign_shards), split_into_pieces, _PIECE_SCHEMA
    )
    shards = pieces.repartition(blocks.tasks, "shard").groupBy("shard")
    return blocks.combine(
        shards.applyInArrow(
            lambda shard: _find_repeated_spans(shard, min_bytes), _SPAN_SCHEMA
        ),
        _remove_spans,
        TRIMMED_SCHEMA,
    )


def _find_anchor_runs(
    block: Block, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(starts, ends, anchors)`` for each run of consecutive window positions that share an anchor."""
    anchor_bytes = window // 2
    is_valid_window = valid_window_mask(block.offsets, window)
    n_windows = max(len(block.data) - window + 1, 0)
    positions = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for batch_start in range(0, n_windows, _HASH_BATCH_SIZE):
        hashes = rolling_hashes(
            block.data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1],
            anchor_bytes,
        )
        min_hashes = sliding_reduce(
            np.minimum,
            hashes * np.uint64(HASH_BASE) | np.uint64(1),
            window - anchor_bytes + 1,
        )
        min_hashes *= is_valid_window[batch_start : batch_start + len(min_hashes)]
        run_starts = np.flatnonzero(changes(min_hashes))
        positions.append(run_starts + batch_start)
        values.append(min_hashes[run_starts])
    anchors = np.concatenate(values)
    is_run_start = changes(anchors)
    bounds = np.append(np.concatenate(positions)[is_run_start], n_windows)
    anchors = anchors[is_run_start]
    is_valid_run = anchors != 0
    return (
        bounds[:-1][is_valid_run],
        bounds[1:][is_valid_run],
        mix64(anchors[is_valid_run]),
    )


def _assign_pieces_to_shards(
    block: Block, anchor_shards: np.ndarray, window: int, n_shards: int
) -> pa.Table:
    starts, ends, anchors = _find_anchor_runs(block, window)
    shards = anchor_shards[np.unique(anchors, return_inverse=True)[1]]
    is_piece_start = changes(shards) | (shards == _HOT)
    is_piece_start[1:] |= starts[1:] != ends[:-1]
    starts = starts[is_piece_start]
    ends = ends[run_offsets(is_piece_start)[1:] - 1]
    shards = shards[is_piece_start]
    is_candidate = shards != _UNIQUE
    pieces, duplicates = _deduplicate_pieces(
        _build_piece_table(
            block,
            starts[is_candidate],
            ends[is_candidate] + window - 1,
            shards[is_candidate],
        )
    )

    is_hot = pc.equal(pieces["shard"], _HOT)
    hot_starts, hot_ends = _span_bounds(pieces.filter(is_hot))
    window_starts = ranges(hot_starts, hot_ends - hot_starts - window + 1)
    hot_shards = (
        np.fromiter(
            map(zlib.crc32, block.pieces(window_starts, window_starts + window)),
            np.int64,
        )
        % n_shards
    )
    hot_pieces, hot_duplicates = _deduplicate_pieces(
        _build_piece_table(block, window_starts, window_starts + window, hot_shards)
    )

    pieces = pa.concat_tables([pieces.filter(pc.invert(is_hot)), hot_pieces])
    codes, unique_indices = factorize(pieces["piece"].combine_chunks())
    piece_starts = pieces["start"].to_numpy()
    origins = piece_starts[unique_indices[codes]]
    references = pa.table({"start": piece_starts, "origin": origins}).filter(
        piece_starts != origins
    )

    # Known duplicates and references need no comparison, so they pass through an arbitrary shard without their bytes.
    starts, ends = block.merged(
        *_span_bounds(pa.concat_tables([duplicates, hot_duplicates]))
    )
    passthrough = _concat_tables(
        pa.table({"start": starts, "length": ends - starts}), references
    )
    passthrough = passthrough.append_column(
        "block", pa.repeat(block.number, len(passthrough))
    )
    return _concat_tables(
        pieces.take(unique_indices),
        passthrough.append_column(
            "shard", [passthrough["start"].to_numpy() % n_shards]
        ),
    )


def _remove_spans(block: Block, mail: pa.Table) -> pa.Table:
    spans = mail.filter(pc.is_valid(mail["length"]))
    references = mail.filter(pc.is_null(mail["length"]))
    shifts = pa.table(
        {
            "origin": references["origin"],
            "shift": pc.subtract(references["start"], references["origin"]),
        }
    )
    spans = _concat_tables(
        spans, spans.join(shifts, "origin", join_type="inner", use_threads=False)
    )
    starts, ends = _span_bounds(spans) + spans["shift"].fill_null(0).to_numpy()
    return block.without(starts, ends)


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def _span_bounds(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    starts = spans["start"].to_numpy()
    return starts, starts + spans["length"].to_numpy()


def _build_piece_table(
    block: Block, starts: np.ndarray, ends: np.ndarray, shards: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": shards,
            "block": np.full(len(starts), block.number),
            "start": starts,
            "length": ends - starts,
            "origin": starts,
            "rank": block.ranks_at(starts),
            "piece": pa.array(block.pieces(starts, ends), pa.binary()),
        }
    )


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces into the lowest-ranked occurrences of each distinct value and their later exact duplicates."""
    codes, unique_indices = factorize(pieces["piece"].combine_chunks())
    ranks = pieces["rank"].to_numpy()
    min_ranks = ranks[unique_indices]
    np.minimum.at(min_ranks, codes, ranks)
    return pieces.filter(ranks == min_ranks[codes]), pieces.filter(
        ranks > min_ranks[codes]
    )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of a shard's pieces covered by windows that also occur in an earlier document."""
    pieces, duplicates = _deduplicate_pieces(shard.filter(pc.is_valid(shard["piece"])))
    duplicates = pa.concat_tables(
        [duplicates, shard.filter(pc.is_null(shard["piece"]))]
    )
    text, offsets = raw_bytes(pieces["piece"].combine_chunks())

    suffixes = suffix_array(text, window)
    suffixes = suffixes[valid_window_mask(offsets, window)[suffixes]]
    ranks = np.repeat(pieces["rank"].to_numpy(), np.diff(offsets))[suffixes]
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes] = ranks > reduce_per_run(
        np.minimum, ranks, common_prefix_lengths(text, suffixes, window) < window
    )

    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = {
        "block": pieces["block"].take(piece_indices),
        "start": pieces["start"].to_numpy()[piece_indices]
        + starts
        - offsets[piece_indices],
        "length": ends - starts + window - 1,
        "origin": pieces["origin"].take(piece_indices),
    }
    return pa.concat_tables(
        [pa.table(spans), pa.table({name: duplicates[name] for name in spans})]
    )
