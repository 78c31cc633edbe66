"""Benchmark decontamination: retrieve candidates with BM25, then verify them by question and answer n-gram overlap.

Benchmark items are indexed in segments of at most ``SEGMENT_TERMS`` terms. A term is a word bigram, ignoring case
and punctuation; with unigrams, most passages would resemble some item. Documents are split into passages of twice
the segment length with 50% overlap, so a leaked segment always fits entirely in one passage. Each passage is used as
a query. Scores are normalized by the segment's self-score, so one threshold works for both short and long items.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from creditroll.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from creditroll.llm.corpus import (
    broadcast_if_small,
    row_key,
    add_package_to_worker_path,
    utf8_bytes,
)
from creditroll.llm.texts import hash_ngrams, hash_tokens, iter_slices, rolling_hashes
from creditroll.llm.wand import ImpactIndex
from creditroll.operators.joins import skew_aware_join
from creditroll.sources.workspace import materialize

SEGMENT_TERMS = 64
# BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_TERM_WORDS = 2
_INDEX_BYTES = 16 << 20
_MATCH_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, item_id long, score double, "
    "question_overlap double, answer_overlap double, leaked boolean"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must score at least ``min_score`` against one of the item's segments. A word of the item is *matched* if
    it is part of an n-gram of ``run_words`` words that also occurs in the document. The item has leaked if at least
    ``min_overlap`` of both its question and its answer is matched. The question alone is enough if it reaches that
    overlap with at least ``telling_words`` matched words. Items without an answer are checked on the question only.
    Items shorter than one n-gram cannot be distinguished from chance matches.
    """

    min_score: float = 0.3
    run_words: int = 5
    min_overlap: float = 0.5
    telling_words: int = 13

    def runs_of(self, doc_words: np.ndarray) -> np.ndarray:
        """Return a document's sorted n-gram hashes, which can be reused to verify multiple items."""
        return np.sort(rolling_hashes(doc_words, self.run_words))

    def verify(
        self, question: np.ndarray, answer: np.ndarray, doc_ngrams: np.ndarray
    ) -> tuple[float, float, bool]:
        """Return ``(question_overlap, answer_overlap, leaked)``. The overlap is NaN for a part with no words."""
        words = np.append(question, answer)
        item_ngrams = rolling_hashes(words, self.run_words)
        is_shared = np.searchsorted(doc_ngrams, item_ngrams, "right") > np.searchsorted(
            doc_ngrams, item_ngrams
        )
        is_matched = np.zeros(len(words), bool)
        is_matched[np.flatnonzero(is_shared)[:, None] + np.arange(self.run_words)] = (
            True
        )
        masks = np.split(is_matched, [len(question)])
        question_overlap, answer_overlap = (
            mask.mean() if len(mask) else math.nan for mask in masks
        )
        both_leaked = all(
            mask.mean() >= self.min_overlap for mask in masks if len(mask)
        )
        question_leaked = (
            question_overlap >= self.min_overlap
            and masks[0].sum() >= self.telling_words
        )
        return question_overlap, answer_overlap, bool(both_leaked or question_leaked)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id, question, answer``. The last sentence or line is the answer."""
    text = coalesce("text", lit(""))
    question = regexp_extract(
        text, r"(?s)^.*(?:[.?!]\s|\n)(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])", 0
    )
    question = when(question == "", text).otherwise(question)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def match_items(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = _INDEX_BYTES,
) -> DataFrame:
    """Return candidate document-item pairs: ``row_key, item_id, score, question_overlap, answer_overlap, leaked``.

    ``items`` has columns ``item_id, question, answer``. Null questions and answers are treated as empty, and duplicate
    rows are dropped. Each broadcast index covers about ``index_bytes`` of item text. Larger item sets take multiple
    passes over the documents; all passes use the same weights, so the result is unchanged.
    """
    add_package_to_worker_path(docs.sparkSession)
    deduped = items.select(
        col("item_id").cast("long"), utf8_bytes("question"), utf8_bytes("answer")
    ).distinct()
    items = materialize(
        deduped.withColumn("item", monotonically_increasing_id()), "items"
    )
    postings = materialize(_build_weighted_postings(items), "postings")
    item_bytes = items.agg(F.sum(length("question") + length("answer"))).first()[0] or 1
    n_passes = math.ceil(item_bytes / index_bytes)

    texts = docs.select(row_key(), utf8_bytes())
    results = []
    for pass_index in range(n_passes):
        in_pass = pmod(xxhash64("item"), lit(n_passes)) == pass_index
        pass_postings = postings.filter(in_pass).toArrow()
        if pass_postings.num_rows:
            matcher = _Matcher(items.filter(in_pass).toArrow(), pass_postings, rule)
            results.append(materialize(_search(texts, matcher), "leaks"))
    return (
        reduce(DataFrame.union, results)
        if results
        else docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, score`` for every row, with its leaked items and their highest score.

    Long texts are never truncated. Null or empty texts are reported as clean, with no item IDs and a score of 0, as
    are all texts when ``items`` is empty. Duplicate rows and rows with a null ID are checked like any other row.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    leaks = match_items(docs, items, rule).filter("leaked").groupBy("row_key")
    leaks_per_row = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("score"),
    )
    return (
        docs.select(row_key())
        .join(leaks_per_row, "row_key", "left")
        .select(
            "row_key.doc_id",
            col("score").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("score").alias("score"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    leaks = materialize(
        match_items(docs, items, rule).filter("leaked").select("row_key").distinct(),
        "contaminated",
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(leaks), "row_key", "left_anti").select(
        "row.*"
    )


def _build_weighted_postings(items: DataFrame) -> DataFrame:
    """Build ``item, segment, term, impact`` postings, with each segment's BM25 weights normalized to sum to 1."""
    terms = items.mapInArrow(
        _extract_segment_terms, "item long, segment long, length long, term long"
    )
    term_counts = materialize(
        terms.groupBy("item", "segment", "length", "term").count(), "terms"
    )
    n_segments, n_terms = term_counts.agg(
        count_distinct("item", "segment"), F.sum("count")
    ).first()
    mean_length = n_terms / n_segments if n_segments else 1.0

    doc_freq = count("*")
    idf = term_counts.groupBy("term").agg(
        log1p((n_segments - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    saturated_tf = (
        col("count")
        * (K1 + 1)
        / (col("count") + K1 * (1 - B + B * col("length") / mean_length))
    )
    weight = col("rarity") * saturated_tf
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "segment"))
    return skew_aware_join(term_counts, idf, "term").select(
        "item", "segment", "term", impact.alias("impact")
    )


def _hash_item_words(items: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the items' concatenated word hashes, with offsets that alternate between question and answer starts."""
    pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    texts = pa.array([text for pair in pairs for text in pair], pa.binary())
    hashed_slices = [hash_tokens(texts[rows]) for rows in iter_slices(texts)]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed_slices])
    return np.concatenate([words for words, _ in hashed_slices]), lengths_to_offsets(
        lengths
    )


def _extract_segment_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, part_offsets = _hash_item_words(batch)
        terms, offsets = hash_ngrams(words, part_offsets[::2], _TERM_WORDS)
        n_terms = np.diff(offsets)
        item_rows = offsets_to_segment_ids(offsets)
        n_segments = -(-n_terms // SEGMENT_TERMS)
        segments = ranges(0, n_terms) * n_segments[item_rows] // n_terms[item_rows]
        global_ids = lengths_to_offsets(n_segments)[item_rows] + segments
        columns = [
            batch["item"].take(item_rows),
            segments,
            np.bincount(global_ids)[global_ids],
            terms.view(np.int64),
        ]
        yield pa.record_batch(columns, ["item", "segment", "length", "term"])


class _Matcher:
    """Matches documents against the items of one pass, using their inverted index and word hashes."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, rule: ContaminationRule
    ) -> None:
        items = items.sort_by("item")
        postings = postings.sort_by([("item", "ascending"), ("segment", "ascending")])
        is_new_segment = changes(
            postings["item"].to_numpy(), postings["segment"].to_numpy()
        )
        terms = postings["term"].to_numpy().view(np.uint64)
        self._index = ImpactIndex(
            terms, np.cumsum(is_new_segment) - 1, postings["impact"].to_numpy()
        )
        self._item_of_segment = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()[is_new_segment]
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._words, self._parts = _hash_item_words(items)
        self._rule = rule

    def match(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, offsets = hash_tokens(docs["text"])
        rows, items, scores = self._retrieve(words, offsets)
        results = []
        for row, candidates in groupby(zip(rows, items), itemgetter(0)):
            doc_ngrams = self._rule.runs_of(words[offsets[row] : offsets[row + 1]])
            for _, item in candidates:
                start, split, end = self._parts[2 * item : 2 * item + 3]
                results.append(
                    self._rule.verify(
                        self._words[start:split], self._words[split:end], doc_ngrams
                    )
                )
        if results:
            candidate_columns = [
                docs["row_key"].take(rows),
                self._item_ids.take(items),
                scores,
            ]
            result_columns = [
                pa.array(np.array(column), from_pandas=True) for column in zip(*results)
            ]
            names = [
                "row_key",
                "item_id",
                "score",
                "question_overlap",
                "answer_overlap",
                "leaked",
            ]
            yield pa.record_batch(candidate_columns + result_columns, names)

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document-item pair whose best passage-segment score reaches ``min_score``, with that score."""
        terms, offsets = hash_ngrams(words, offsets, _TERM_WORDS)
        positions, term_ids = self._index.known_terms(terms)
        rows = np.searchsorted(offsets, positions, "right") - 1
        stride_ids = (positions - offsets[rows]) // SEGMENT_TERMS
        n_passages = np.maximum((np.diff(offsets) - 1) // SEGMENT_TERMS, 1)
        passage_offsets = lengths_to_offsets(n_passages)
        passages = [
            passage_offsets[rows] + np.clip(stride_ids - lag, 0, n_passages[rows] - 1)
            for lag in (0, 1)
        ]

        hits, segments, scores = self._index.search(
            np.concatenate(passages), np.tile(term_ids, 2), self._rule.min_score
        )
        rows, items = (
            offsets_to_segment_ids(passage_offsets)[hits],
            self._item_of_segment[segments],
        )
        order = np.lexsort([-scores, items, rows])
        best = order[changes(rows[order], items[order])]
        return rows[best], items[best], scores[best]


def _search(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    broadcast_matcher = texts.sparkSession.sparkContext.broadcast(matcher)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield from broadcast_matcher.value.match(batch[rows])

    return texts.mapInArrow(search_partition, _MATCH_SCHEMA)
