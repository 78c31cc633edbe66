"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Bin packing is planned on the histogram of piece lengths, which has at most one entry per length regardless of corpus
size. This gives one global plan rather than one per partition. The n-th piece of a given length is then assigned to
the plan's n-th slot for that length.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from creditroll.llm.bin_packing import Pattern, plan_bins
from creditroll.llm.corpus import doc_id, add_package_to_worker_path, utf8_bytes
from creditroll.llm.texts import iter_slices
from creditroll.llm.tokens import CachingEncoder
from creditroll.operators.ranking import add_global_row_number
from creditroll.sources.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_ID_BYTES = 4
_ENCODE_BATCH_BYTES = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces: ``doc_id, piece, start, length, ids``.

    Every piece after a document's first has ``capacity`` tokens. ``start`` is the piece's token offset within the
    document, and ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``eos_id``. Every row is treated as a separate document,
    including duplicates and rows with a null id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    add_package_to_worker_path(docs.sparkSession)
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(tokenizer_path)
    )

    def split_document(document_id: int | None, ids: bytes) -> Iterator[tuple]:
        ids += eos_id.to_bytes(_ID_BYTES, "little")
        for piece_index, end in enumerate(
            reversed(range(len(ids) // _ID_BYTES, 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield document_id, piece_index, start, end - start, ids[
                start * _ID_BYTES : end * _ID_BYTES
            ]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], _ENCODE_BATCH_BYTES)
        ):
            encoded = encoder_bc.value.encode(chunk["text"]).to_pylist()
            # Arrow's pool would otherwise retain the memory freed after encoding, and other stages reuse this worker.
            pa.default_memory_pool().release_unused()
            pieces = [
                piece
                for row in zip(chunk["doc_id"].to_pylist(), encoded)
                for piece in split_document(*row)
            ]
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    texts_df = docs.select(
        doc_id(), make_valid_utf8(utf8_bytes().cast("string")).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences of ``capacity`` tokens.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in order of
    ``doc_id`` and ``piece``. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    row_struct = struct(
        *[pieces_df[name] for name in pieces_df.drop("sequence_id", "offset").columns]
    )
    keyed_df = materialize(
        pieces_df.select(
            monotonically_increasing_id().alias("key"), row_struct.alias("row")
        ),
        "pieces",
    )
    metadata_df = keyed_df.select("key", "row.length", "row.doc_id", "row.piece")

    # The sizes of both the histogram and the plan are bounded by the capacity.
    plan = plan_bins(dict(metadata_df.groupBy("length").count().collect()), capacity)
    slots_df = broadcast(spark.createDataFrame(_build_placement_table(plan)))

    numbered_df = add_global_row_number(
        metadata_df, ["length", "doc_id", "piece", "key"], "number"
    )
    matched_df = numbered_df.join(slots_df, "length").filter(
        "number >= first_number AND number < end_number"
    )
    assignments_df = matched_df.selectExpr(
        "key",
        "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )
    return keyed_df.join(assignments_df, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per training sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    grouped_df = placed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_placement_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Map each length in each pattern to a range of piece row numbers (1-based, ordered by ascending length)."""
    slots, first_sequence = [], 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            slots.append((length, first_sequence, offset, per_sequence, n_sequences))
            offset += length * per_sequence
        first_sequence += n_sequences

    rows, start = [], 1
    for length, first_sequence, offset, per_sequence, n_sequences in sorted(slots):
        end = start + per_sequence * n_sequences
        rows.append(
            dict(
                zip(
                    _PLACEMENT_COLUMNS,
                    (length, start, end, per_sequence, first_sequence, offset),
                )
            )
        )
        start = end
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
