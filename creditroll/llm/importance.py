"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log-weights and taking the
top k samples without replacement in proportion to the weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, desc, lit, log

from creditroll.llm.arrays import sum_segments
from creditroll.llm.corpus import (
    doc_id,
    add_package_to_worker_path,
    deterministic_uniform,
    utf8_bytes,
)
from creditroll.llm.texts import hash_ngrams, hash_tokens, iter_slices
from creditroll.operators.ranking import add_global_row_number
from creditroll.sources.workspace import materialize

# Number of unigrams and bigrams in a 256-token example.
EXAMPLE_NGRAMS = 511


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    n_buckets: int = 1 << 16,
    prior_count: float = 1.0,
) -> np.ndarray:
    """Return the log of the target-to-raw probability ratio for each n-gram hash bucket, using all input texts.

    Target counts are smoothed towards the raw model with ``prior_count`` n-grams per bucket, so n-grams that are
    unseen only because the target is small have little effect. If there is no target text, all ratios are 1.
    """
    raw_probs = _count_ngrams(raw_df, n_buckets) + 1.0
    raw_probs /= raw_probs.sum()
    target_counts = (
        _count_ngrams(target_df, n_buckets) + prior_count * n_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, log_weight, sample_key`` for every row, where the key is the log-weight plus Gumbel noise.

    The method assumes fixed-length examples; otherwise length would dominate content. The log-weight is therefore
    length-normalised: the mean log-ratio of the text's n-grams, multiplied by ``EXAMPLE_NGRAMS``.

    Texts are never truncated, and a null or empty text has log-weight 0. The noise is deterministic given the seed,
    id and text, so task retries give the same result and duplicate rows tie. Null ids get no special handling, and
    extra columns are ignored.
    """
    add_package_to_worker_path(docs.sparkSession)
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> np.ndarray:
        totals = n_ngrams = 0
        for bucket_ids, offsets in _hash_ngrams_to_buckets(
            texts, len(log_ratios_bc.value)
        ):
            totals = totals + sum_segments(log_ratios_bc.value[bucket_ids], offsets)
            n_ngrams = n_ngrams + np.diff(offsets)
        return EXAMPLE_NGRAMS * totals / np.maximum(n_ngrams, 1)

    @arrow_udf("double")
    def log_weight_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute_log_weights(texts[rows]) for rows in iter_slices(texts)]
            )
        )

    noise = -log(-log(deterministic_uniform(lit(seed), doc_id(), "text")))
    weighted_df = docs.select(
        doc_id(), log_weight_udf(utf8_bytes()).alias("log_weight"), noise.alias("noise")
    )
    return weighted_df.select(
        "doc_id", "log_weight", (col("log_weight") + col("noise")).alias("sample_key")
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, size: int, seed: int = 0
) -> DataFrame:
    """Rank the output of ``compute_importance_weights`` and flag the top ``size`` rows as ``selected``.

    ``sample_rank`` starts at 1. Ties are broken by id, and duplicate rows rank in arbitrary order. If there are at
    most ``size`` rows, all are selected.
    """
    weighted_df = materialize(
        compute_importance_weights(docs, log_ratios, seed), "weights"
    )
    ranked_df = add_global_row_number(
        weighted_df, [desc("sample_key"), asc_nulls_last("doc_id")], "sample_rank"
    )
    return ranked_df.withColumn("selected", col("sample_rank") <= size)


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text offsets, first for unigrams and then for bigrams."""
    unigrams = hash_tokens(texts, symbols=True)
    for hashes, offsets in (unigrams, hash_ngrams(*unigrams, 2)):
        yield ((hashes >> np.uint64(33)).view(np.int64) * n_buckets) >> 31, offsets


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    add_package_to_worker_path(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            for bucket_ids, _ in _hash_ngrams_to_buckets(texts, n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs.select(utf8_bytes()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )
