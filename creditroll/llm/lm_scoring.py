"""Score whole documents with a GRU language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-document token. All training
tokens are counted and trained on: each task trains on its own partition, and the weights are averaged after each of
a few rounds. The network has one output class per frequent ("named") word and a single "rare" class for the rest.
The rare class's probability is split by add-one smoothed counts, so a score is the probability of the actual text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from creditroll.llm.arrays import lengths_to_offsets, sum_segments
from creditroll.llm.corpus import (
    doc_id,
    add_package_to_worker_path,
    deterministic_uniform,
    utf8_bytes,
)
from creditroll.llm.gru import Network, Trainer
from creditroll.llm.texts import binary_array, iter_slices
from creditroll.operators.joins import skew_aware_join, sample_for_hot_keys
from creditroll.sources.workspace import materialize

# The end-of-document token is the empty word, which cannot occur in a text.
_END_WORD = b""
# Limits on the number and byte length of the frequent words whose counts are broadcast. Other counts are joined.
_MAX_BROADCAST_WORDS = 1 << 18
_MAX_COMMON_WORD_BYTES = 64

# (fraction of training documents, learning rate) for each round of weight averaging. Early rounds are short
# because the tasks' weights diverge most at the start of training.
_TRAINING_SCHEDULE = ((1 / 16, 0.02), (3 / 16, 0.01), (3 / 4, 0.003))
_UPDATES_PER_STREAM = 200
_BATCH_SIZE_RANGE = (4, 256)
_STREAM_BYTES = 32 << 20
_TOKENIZE_BATCH_BYTES = 4 << 20
# Weights are averaged in chunks, first within groups of tasks, so that no reducer reads from every other task.
_AVERAGING_CHUNK_SIZE = 1 << 11
_TASKS_PER_GROUP = 1 << 10
_WEIGHTS_SCHEMA = "start long, n_tokens long, weights binary"


@dataclass(frozen=True)
class Vocabulary:
    """The end token and the most frequent words, with counts. The first ``named`` entries have their own token id."""

    words: pa.Array
    counts: np.ndarray
    named: int

    def numbers(self, words: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each word's vocabulary index, or the vocabulary size for out-of-vocabulary words."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network, with the materialized ``word, count`` table of all ``n_tokens`` training tokens."""

    network: Network
    weights: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_recurrent_model(
    docs: DataFrame,
    named_words: int = 4095,
    hidden_size: int = 16,
    bptt_steps: int = 16,
    broadcast_words: int = _MAX_BROADCAST_WORDS,
) -> RecurrentModel:
    """Train on every token in the ``text`` column, truncating backpropagation through time to ``bptt_steps`` steps.

    ``broadcast_words`` only controls which counts are broadcast rather than joined; it does not affect scores.
    Rows are not deduplicated, and a null text contributes only the end token. Empty input gives an untrained model.
    """
    add_package_to_worker_path(docs.sparkSession)
    texts_df = docs.select(
        utf8_bytes(), deterministic_uniform(doc_id(), "text").alias("turn")
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    end_token_count = F.sum(when(col("word") == lit(_END_WORD), col("count")))
    n_tokens, n_distinct, n_docs = (
        total or 0
        for total in counts_df.agg(F.sum("count"), count("*"), end_token_count).first()
    )

    short_words_df = counts_df.filter(length("word").between(1, _MAX_COMMON_WORD_BYTES))
    top_words = _get_top_words(short_words_df, max(named_words, broadcast_words))
    words = pa.array([_END_WORD, *top_words["word"].to_pylist()])
    word_counts = np.append(n_docs, top_words["count"].to_numpy())
    n_named = min(named_words, len(words))

    token_counts = np.append(
        word_counts[:n_named], n_tokens - word_counts[:n_named].sum()
    )
    network = Network.for_counts(token_counts, hidden_size)
    weights = network.initial_weights(token_counts)
    vocabulary = Vocabulary(
        words.take(np.arange(n_named)), word_counts[:n_named], n_named
    )
    lower_bound = 0.0
    for fraction, learning_rate in _TRAINING_SCHEDULE:
        round_df = texts_df.filter(
            (col("turn") >= lower_bound) & (col("turn") < lower_bound + fraction)
        ).select("text")
        weights = _train(
            round_df, vocabulary, Trainer(network, weights, learning_rate, bptt_steps)
        )
        lower_bound = lower_bound + fraction
    return RecurrentModel(
        network,
        weights,
        Vocabulary(words, word_counts, n_named),
        counts_df,
        n_tokens,
        n_distinct,
    )


def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is the same under an
    add-one smoothed unigram model, and ``n_known`` counts the tokens seen in training.

    A null or empty text consists of just the end token. Duplicate rows and null ids get no special handling.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    add_package_to_worker_path(docs.sparkSession)
    network, weights = model.network, model.weights
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(model.vocabulary)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_stream(stream, vocabulary_bc.value, network, weights)
            for stream in _iter_streams(batches)
        )

    stats_schema = "n_tokens long, n_rare long, known long, named_mass double, rare_mass double, uncommon array<binary>"
    scored_df = docs.select(doc_id(), utf8_bytes()).mapInArrow(
        score_partition, f"{stats_schema}, network double, doc_id long"
    )
    scored_df = materialize(
        scored_df.withColumn("row", monotonically_increasing_id()), "scores"
    )

    # A word too long to broadcast, such as an address in a footer, can still be in most documents and skew the join.
    word = explode("uncommon").alias("word")
    oov_df = skew_aware_join(
        scored_df.select("row", word),
        model.counts,
        "word",
        "left",
        sample_for_hot_keys(scored_df).select(word),
    )
    oov_stats_df = oov_df.groupBy("row").agg(
        count("count").alias("more_known"),
        F.sum(log10(col("count") + 1)).alias("more_mass"),
    )
    return scored_df.join(oov_stats_df, "row", "left").select(
        "doc_id", "n_tokens", *_score_columns(model)
    )


def _get_top_words(counts_df: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent words, prefiltering with a histogram so tasks don't each send their own top k."""
    log2_count = floor(log2("count"))
    histogram = sorted(counts_df.groupBy(log2_count).count().collect(), reverse=True)
    cumulative_counts = zip(histogram, accumulate(n_words for _, n_words in histogram))
    min_bucket = next(
        (bucket for (bucket, _), n_words in cumulative_counts if n_words >= k), 0
    )
    return (
        counts_df.filter(log2_count >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(k)
        .toArrow()
    )


def _score_columns(model: RecurrentModel) -> list[Column]:
    """Build the output columns from the ``*_mass`` columns, which sum log10(count + 1) over named or rare tokens."""
    smoothed_total = model.n_tokens + model.n_distinct + 1
    named_counts = model.vocabulary.counts[: model.vocabulary.named]
    rare_total = (
        smoothed_total - int(named_counts.sum()) - np.count_nonzero(named_counts)
    )
    rare_mass = col("rare_mass") + zeroifnull("more_mass")
    return [
        (col("known") + zeroifnull("more_known")).alias("n_known"),
        (
            col("named_mass") + rare_mass - col("n_tokens") * math.log10(smoothed_total)
        ).alias("base_score"),
        (col("network") + rare_mass - col("n_rare") * math.log10(rare_total)).alias(
            "score"
        ),
    ]


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize the texts in slices, yielding a flat token array and per-text offsets for each slice."""
    for rows in iter_slices(texts, _TOKENIZE_BATCH_BYTES):
        # With a trailing space and no leading whitespace, the split yields exactly one empty word: the end token.
        padded = pc.binary_join_element_wise(
            texts[rows].cast(pa.binary()), b"", b" "
        ).view(pa.string())
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(pc.ascii_ltrim_whitespace(padded))
        )
        yield token_lists.values.view(
            pa.binary()
        ), token_lists.offsets.to_numpy().astype(np.int64)
        # Arrow's pool would otherwise retain the memory freed after splitting while NumPy allocates for the network.
        pa.default_memory_pool().release_unused()


def _iter_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], _STREAM_BYTES)
    )
    pa.default_memory_pool().release_unused()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for stream in _iter_streams(batches):
        word_counts = pa.chunked_array(
            [words for words, _ in _words(stream["text"])]
        ).value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _train(texts_df: DataFrame, vocabulary: Vocabulary, trainer: Trainer) -> np.ndarray:
    """Run a copy of the trainer on each partition and average the resulting weights, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in _iter_streams(batches):
            token_ids = np.concatenate(
                [vocabulary.numbers(words) for words, _ in _words(stream["text"])]
            )
            trainer.learn(
                token_ids,
                lanes=int(
                    np.clip(
                        len(token_ids) // (_UPDATES_PER_STREAM * trainer.window),
                        *_BATCH_SIZE_RANGE,
                    )
                ),
            )
        if trainer.n_tokens:
            bounds = np.append(
                np.arange(0, len(trainer.vector), _AVERAGING_CHUNK_SIZE),
                len(trainer.vector),
            )
            columns = [
                bounds[:-1],
                np.full(len(bounds) - 1, trainer.n_tokens),
                binary_array(trainer.vector, bounds),
            ]
            yield pa.record_batch(columns, ["start", "n_tokens", "weights"])

    task_weights_df = texts_df.mapInArrow(train_partition, _WEIGHTS_SCHEMA).withColumn(
        "team", floor(spark_partition_id() / _TASKS_PER_GROUP)
    )
    group_weights_df = task_weights_df.groupBy("team", "start").applyInArrow(
        _average_weights, _WEIGHTS_SCHEMA
    )
    chunks = sorted(
        group_weights_df.groupBy("start")
        .applyInArrow(_average_weights, _WEIGHTS_SCHEMA)
        .collect()
    )
    return (
        np.frombuffer(b"".join(chunk.weights for chunk in chunks), np.float32)
        if chunks
        else trainer.vector
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += (
            np.frombuffer(row["weights"], np.float32).astype(np.float64)
            * row["n_tokens"]
        )
        n_tokens += row["n_tokens"]
    mean = (weighted_sum / n_tokens).astype(np.float32).tobytes()
    yield pa.record_batch(
        {"start": [row["start"]], "n_tokens": [n_tokens], "weights": [mean]}
    )


def _score_stream(
    stream: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: Network,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Compute partial scores per document, listing out-of-vocabulary words in ``uncommon`` for a later count join."""
    log_counts = np.append(np.log10(vocabulary.counts + 1.0), 0)
    slices = list(_words(stream["text"]))
    stats_batches = []
    # Each lookup rehashes the whole vocabulary, so look up all slices in one call.
    token_ids = vocabulary.numbers(pa.chunked_array([words for words, _ in slices]))
    for (words, offsets), slice_token_ids in zip(
        slices, np.split(token_ids, np.cumsum([len(words) for words, _ in slices]))
    ):
        token_log_counts = log_counts[slice_token_ids]
        is_rare = slice_token_ids >= vocabulary.named
        oov_indices = np.flatnonzero(slice_token_ids == len(vocabulary.words))
        oov_words = words.take(oov_indices)
        stats = {
            "n_tokens": np.diff(offsets),
            "n_rare": sum_segments(is_rare, offsets).astype(np.int64),
            "known": sum_segments(token_log_counts > 0, offsets).astype(np.int64),
            "named_mass": sum_segments(token_log_counts * ~is_rare, offsets),
            "rare_mass": sum_segments(token_log_counts * is_rare, offsets),
            "uncommon": pa.ListArray.from_arrays(
                np.searchsorted(oov_indices, offsets).astype(np.int32), oov_words
            ),
        }
        stats_batches.append(pa.record_batch(stats))
    scored = pa.concat_batches(stats_batches)
    token_ids = np.minimum(token_ids, vocabulary.named)
    slices.clear()
    pa.default_memory_pool().release_unused()
    log_likelihoods = network.log_likelihoods(
        weights, token_ids, lengths_to_offsets(scored["n_tokens"].to_numpy())
    )
    scored = scored.append_column("network", pa.array(log_likelihoods / math.log(10)))
    return scored.append_column("doc_id", stream["doc_id"])
