"""Test Kneser-Ney models against the recursive definition, and language ID on held-out texts and unknown languages."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from creditroll.llm import queries
from creditroll.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterNgrams,
    cross_entropies,
    fit_model,
    probabilities,
)
from creditroll.llm.language_id import fit_language_identifier, identify_languages
from tests.helpers import rows
from tests.llm.corpora import (
    make_document_table,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)

LANGUAGES = ("de", "en", "es")


def binary(*texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def kneser_ney(counts, gram):
    if not gram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    discounted_count = max(counts[gram] - discount, 0)
    return (
        (discounted_count + discount * len(successor_counts) * lower_order_prob)
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 90, LANGUAGES[n % 3]), LANGUAGES[n % 3])
            for n in range(900)
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def test_cross_entropies_follow_the_recursive_definition():
    train_texts = [generate_text(1, 60), "Hello, WORLD 42!"]
    texts = [generate_text(2, 10), "wörld... hello", "x"]
    counts = Counter(gram for text in train_texts for gram in trigrams(text))
    expected = [
        np.mean([-math.log2(kneser_ney(counts, gram)) for gram in trigrams(text)])
        for text in texts
    ]
    actual = cross_entropies(
        [fit_model(binary(*train_texts), 3)], CharacterNgrams(binary(*texts), 3)
    )
    assert actual[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", ["the", " re", "zzh", "???"])
def test_probabilities_sum_to_one_for_any_context(context):
    ngrams = np.array(
        [[*map(ord, context), code] for code in range(ALPHABET_SIZE)], np.uint64
    )
    assert probabilities(
        fit_model(binary(generate_text(1, 200)), 4), ngrams
    ).sum() == pytest.approx(1)


def test_accepts_known_languages_and_rejects_unknown_ones(spark, identifier):
    known_docs = [
        (n, generate_text(-n, 8 + n % 200, LANGUAGES[n % 3])) for n in range(1, 600)
    ]
    known_docs += [(600, generate_text(1, 40, "de").upper().replace(" ", "!! 7 "))]
    unknown_docs = [
        (-1, generate_text(1, 40, "ru")),
        (-2, "qxjk vbwz fgqp " * 20),
        (-3, generate_text(2, 30) + " " + generate_text(3, 9_000, "ru")),
    ]
    for row in identify_languages(
        documents(spark, known_docs + unknown_docs), identifier
    ).collect():
        assert row.rejected == (row.doc_id < 0) and 0 <= row.score <= 1
        assert (
            row.lang_pred == LANGUAGES[row.doc_id % 3]
            or row.rejected
            and row.lang_pred in LANGUAGES
        )


def test_max_sample_bytes_limits_model_size(labelled):
    small_identifier = fit_language_identifier(labelled, max_sample_bytes=1_500)
    assert tuple(small_identifier.models) == LANGUAGES and all(
        len(model[-1].ngrams) < 1_200 for model in small_identifier.models.values()
    )


def test_handles_edge_case_rows(spark, identifier):
    docs_df = documents(spark, edge_case_rows())
    for classifier in (identifier, fit_language_identifier(docs_df)):
        predictions = identify_languages(docs_df, classifier).collect()
        assert len(predictions) == len(edge_case_rows())
        undetermined = [
            (row.doc_id, row.score, row.rejected)
            for row in predictions
            if row.lang_pred not in LANGUAGES
        ]
        assert rows(undetermined) == rows(
            [(doc_id, 0.0, True) for doc_id in (2, 3, 4, None, 12)]
        )


def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(spark):
    docs_df = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    for train_df, expected in (
        (docs_df, ("xx", 0.5)),
        (docs_df.withColumn("lang", lit(None)), ("und", 0.0)),
    ):
        predictions_df = identify_languages(docs_df, fit_language_identifier(train_df))
        assert predictions_df.select("lang_pred", "score").collect() == [expected] * 2


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_rows(f"{data_root}/sf0.01", columns=["doc_id", "text", "lang"])
    predictions = queries.language_predictions(spark, f"{data_root}/sf0.01").collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert (
        np.mean(
            [held_out[doc_id] == lang for doc_id, _, lang in docs if doc_id in held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01

    relabelled = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang in docs
    ]
    relabelled_predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, make_document_table(relabelled))
    )
    assert rows(relabelled_predictions_df) == rows(predictions)
