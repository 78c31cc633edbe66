"""Test importance weights against unhashed n-gram models, and Gumbel top-k against its expected sampling rates."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from creditroll.llm import queries
from creditroll.llm.importance import (
    EXAMPLE_NGRAMS,
    fit_log_ratios,
    resample,
    compute_importance_weights,
)
from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_rows


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    return tokens + list(zip(tokens, tokens[1:]))


def test_weights_match_target_to_raw_log_ratios(spark):
    texts = [
        "The cat sat, the cat ran.",
        "Ünder 2 cats",
        "BUY now!!! buy NOW!!!",
        "the end",
    ]
    num_buckets = 1 << 20
    target_counts, raw_counts = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(gram):
        raw_prob = (raw_counts[gram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[gram] + 10 * raw_prob)
            / (target_counts.total() + 10)
            / raw_prob
        )

    docs_df = documents(spark, list(enumerate(texts)))
    weights_df = compute_importance_weights(
        docs_df,
        fit_log_ratios(
            docs_df.filter("doc_id < 2"),
            docs_df,
            num_buckets,
            prior_count=10 / num_buckets,
        ),
    )
    expected = [
        EXAMPLE_NGRAMS * np.mean(list(map(log_ratio, ngrams(text)))) for text in texts
    ]
    assert [row.log_weight for row in sorted(weights_df.collect())] == pytest.approx(
        expected
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs_df = documents(spark, [(i, "word" * (i % 2)) for i in range(20_000)])
    triple_weight_log_ratios = np.full(16, math.log(3) / EXAMPLE_NGRAMS)
    sample = (
        resample(docs_df, triple_weight_log_ratios, size=1_000)
        .filter("selected")
        .collect()
    )
    assert len(sample) == 1_000 and np.mean(
        [row.doc_id % 2 for row in sample]
    ) == pytest.approx(0.75, abs=0.04)
    assert rows(
        resample(docs_df.repartition(5), triple_weight_log_ratios, 1_000).filter(
            "selected"
        )
    ) == rows(sample)
    reseeded_sample = (
        resample(docs_df, triple_weight_log_ratios, 1_000, seed=1)
        .filter("selected")
        .collect()
    )
    assert (
        len({row.doc_id for row in sample} & {row.doc_id for row in reseeded_sample})
        < 150
    )


def test_handles_edge_case_rows_and_empty_target(spark):
    docs_df = documents(spark, edge_case_rows())
    ranked = resample(
        docs_df,
        fit_log_ratios(documents(spark, [(1, generate_text(1, 500, "de"))]), docs_df),
        size=100,
    ).collect()
    assert sorted(row.sample_rank for row in ranked) == list(
        range(1, len(edge_case_rows()) + 1)
    )
    assert all(row.selected for row in ranked)
    assert {row.doc_id for row in ranked if row.log_weight == 0} == {2, 3, 4, None}
    assert [row.doc_id for row in ranked if row.sample_rank <= 2] == [8, 8]
    assert fit_log_ratios(docs_df.limit(0), docs_df) == pytest.approx(0)


def test_query_prefers_high_quality_to_low_quality_and_toxic_documents(
    spark, data_root
):
    """Identify toxic documents by their text, because over a third of those labelled toxic contain no insult."""
    corpus_dir = f"{data_root}/sf0.1"
    selected = dict(
        queries.importance_sample(spark, corpus_dir)
        .select("doc_id", "selected")
        .collect()
    )
    labels = read_rows(corpus_dir, "labels", ["doc_id", "quality", "toxic"])

    def selection_rate(target_label):
        return np.mean(
            [selected[doc_id] for doc_id, *label in labels if label == target_label]
        )

    toxic_selected = [
        selected[doc_id]
        for doc_id, text in read_rows(corpus_dir)
        if re.search(r"\b(idiot|moron|loser)\b", text)
    ]
    assert (
        selection_rate([1, 0]) > 0.9
        and selection_rate([0, 0]) < 0.15
        and np.mean(toxic_selected) < 0.3
    )
