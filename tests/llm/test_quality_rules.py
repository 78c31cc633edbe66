"""Test quality signals against a pure Python reference, and the risk guarantee of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from creditroll.llm import queries
from creditroll.llm.quality_rules import (
    RiskControl,
    apply_quality_rules,
    binomial_cdf,
    calibrate,
    quality_signals,
)
from tests.helpers import physical_plan, rows
from tests.llm.corpora import (
    LABELS,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    make_table,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ONE_RULE = RiskControl(cutoffs={("n_symbols", "n_words"): 0.1})


def reference_base_signals(doc_id, text, *_):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def holdout(spark, entries):
    """Build signal and label DataFrames from ``(stratum, symbols per thousand words, quality)`` tuples."""
    records = [(doc_id, *entry, 1000, False) for doc_id, entry in enumerate(entries)]
    schema = "doc_id long, stratum string, n_symbols long, quality int, n_words long, base_failed boolean"
    labelled_df = spark.createDataFrame(records, schema).coalesce(2)
    return labelled_df.drop("quality"), labelled_df.select("doc_id", "quality")


def test_signals_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\r\nx\nx\n \n \n",
        "a\xa0b\x1cc\x85 😀 <#>",
        "no " * 40_000,
    ]
    texts += [
        "".join(rng.choices("ab|  \n\n\t", k=rng.randrange(300))) for _ in range(100)
    ]
    docs = edge_case_rows() + list(enumerate(texts, 100))
    signals_df = quality_signals(documents(spark, docs))
    assert rows(signals_df.select(BASE_COLUMNS)) == rows(
        [reference_base_signals(*row) for row in docs]
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(signals_df))


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 90), (3, 90), (90, 90), (40, 1000)]
    trials_df = spark.createDataFrame(cases, "k long, n long")
    for k, n, tail in trials_df.select(
        "k", "n", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        assert tail == pytest.approx(
            sum(math.comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1)),
            rel=1e-10,
        )


def test_required_sample_size_grows_with_number_of_strata(spark):
    """With no rejected documents, the p-value 0.95 ** 59 is just below 0.05 and 0.95 ** 72 is just below 0.05 / 2."""

    def get_certified_strata(**good_doc_counts):
        entries = [
            (stratum, 0, 1)
            for stratum, count in good_doc_counts.items()
            for _ in range(count)
        ]
        return {
            row.stratum
            for row in calibrate(*holdout(spark, entries), ONE_RULE).collect()
        }

    assert get_certified_strata(a=58) == set()
    assert get_certified_strata(a=59) == {"a"}
    assert get_certified_strata(a=71, b=72) == {"b"}


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Low-quality documents are common and resemble good ones, so only the risk bound prevents stricter cutoffs.
    rng = random.Random(0)
    means = {f"stratum {i}": 10 + 5 * i for i in range(20)}
    entries = [
        (stratum, round(rng.expovariate(1 / (mean * scale))), quality)
        for stratum, mean in means.items()
        for quality, scale in [(1, 1), (0, 3)] * 500
    ]
    calibrated = calibrate(*holdout(spark, entries), ONE_RULE).collect()
    true_risks = [
        math.exp(-100 * row.leniency / means[row.stratum]) for row in calibrated
    ]
    assert len(calibrated) == len(means) and 0.01 < max(true_risks) <= 0.05


def test_applies_cutoffs_per_stratum_and_tolerates_null_and_duplicate_labels(spark):
    def make_text_with_symbols(seed, symbols_per_word):
        return generate_text(seed, 60).replace(" ", "#" * symbols_per_word + " ")

    docs = [(n, make_text_with_symbols(n, int(n >= 100)), None) for n in range(110)]
    docs += [
        (n, make_text_with_symbols(n, 1 if n < 300 else 3), "code")
        for n in range(200, 310)
    ]
    docs += [
        (400, make_text_with_symbols(400, 3), "unlabelled"),
        (None, make_text_with_symbols(401, 1), None),
        (402, None, None),
        docs[0],
    ]
    labels = [(n, int(n % 200 < 100), None) for n in [*range(110), *range(200, 310), 0]]
    labels += [(None, 1, 0), (400, None, 0)]
    result_df = apply_quality_rules(
        documents(spark, docs), spark.createDataFrame(make_table(LABELS, labels))
    )
    assert result_df.count() == len(docs)
    rejected_ids = {row.doc_id for row in result_df.filter("NOT kept").collect()}
    assert rejected_ids == {*range(100, 110), *range(300, 310), None, 402}


def test_documents_are_not_shuffled_by_stratum(spark, as_if_large):
    result_df = apply_quality_rules(
        documents(spark, edge_case_rows()),
        spark.createDataFrame(make_table(LABELS, [(1, 1, 0)])),
    )
    assert "hashpartitioning" not in physical_plan(result_df)


def test_query_rejects_low_quality_and_keeps_high_quality_documents(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    result = queries.quality_verdicts(spark, corpus_dir).collect()
    assert rows([row[: len(BASE_COLUMNS)] for row in result]) == rows(
        [reference_base_signals(*row) for row in read_rows(corpus_dir)]
    )
    quality_by_doc = dict(read_rows(corpus_dir, "labels", ["doc_id", "quality"]))
    outcomes = Counter(
        (quality_by_doc.get(row.doc_id), row.kept)
        for row in result
        if not row.base_failed
    )
    assert (
        outcomes[1, False] < 0.01 * outcomes[1, True]
        and outcomes[0, True] < 0.1 * outcomes[0, False]
    )
