"""Test block-max WAND against exhaustive scoring, BM25 against its formula, and detection of synthetic leaks."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from creditroll.llm import queries
from creditroll.llm.arrays import mix64
from creditroll.llm.decontamination import (
    ContaminationRule,
    flag_contaminated,
    match_items,
    split_items,
)
from creditroll.llm.wand import ImpactIndex
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    BENCHMARK,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    make_table,
)

ITEMS = [
    (i, generate_text(f"question {i}", 30), generate_text(f"answer {i}", 8))
    for i in range(30)
]
ITEMS += [
    (30, generate_text("short", 8), generate_text("reply", 3)),
    (31, generate_text("essay", 700), None),
]
ITEMS += [(32, "the", "an"), (33, None, "")]


def items(spark, entries=ITEMS):
    return spark.createDataFrame(
        entries, "item_id long, question string, answer string"
    ).coalesce(2)


def contaminating_items_by_doc(flags_df):
    return {row.doc_id: row.item_ids for row in flags_df.collect() if row.contaminated}


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.8, 2.5])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(block, threshold):
    rng = np.random.default_rng(block)
    impacts = rng.random((60, 300)) ** 4 * (
        rng.random((60, 300)) < 1 / np.arange(1, 61)[:, None]
    )
    terms, entries = np.nonzero(impacts)
    index = ImpactIndex(mix64(terms), entries, impacts[terms, entries], block)
    query_mask = rng.random((80, 70)) < rng.random((80, 1))
    query_ids, query_terms = np.nonzero(query_mask)

    positions, posting_lists = index.known_terms(mix64(query_terms))
    hits = index.search(
        np.tile(query_ids[positions], 2), np.tile(posting_lists, 2), threshold
    )
    scores = query_mask[:, :60] @ impacts
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in zip(*np.nonzero(scores >= threshold))
    }
    assert len(hits[0]) == len(expected) > 0
    assert {
        (query, entry): score for query, entry, score in zip(*hits)
    } == pytest.approx(expected)


def test_scores_are_bm25_normalised_by_item_self_score(spark):
    def bigrams(words):
        return list(zip(words, words[1:]))

    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abcdefghijklmnop"), size))
        for size in [*range(8, 60, 4), 5, 100, 129, 400]
    ]
    term_freqs = [Counter(bigrams(text.split())) for text in texts[:-4]]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def bm25(query, tf):
        norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            term: math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in tf
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + norm)
            for term in set(query) & set(tf)
        )

    expected = []
    for doc_id, terms in enumerate(bigrams(text.split()) for text in texts):
        for item_id, tf in enumerate(term_freqs):
            best_score = max(
                bm25(terms[start : start + 128], tf)
                for start in range(0, len(terms), 64)
            ) / bm25(tf, tf)
            expected += [(doc_id, item_id, best_score)] if best_score >= 0.2 else []
    items_df = items(spark, [(i, text, None) for i, text in enumerate(texts[:-4])])
    matches_df = match_items(
        documents(spark, list(enumerate(texts))),
        items_df,
        ContaminationRule(min_score=0.2),
    )
    assert_same_rows(matches_df.select("row_key.doc_id", "item_id", "score"), expected)


@pytest.mark.parametrize("index_bytes", [4_000, 1 << 20])
def test_detects_leaks_regardless_of_position_formatting_or_small_edits(
    spark, index_bytes
):
    def item_text(item_id):
        return f"{ITEMS[item_id][1]}? {ITEMS[item_id][2] or ''}"

    edited = item_text(2).split()
    edited[10] = edited[25] = "changed"
    leaks = {
        100
        + offset: (
            f"{generate_text(offset, offset)} {item_text(0)} {generate_text(-offset, 150)}",
            [0],
        )
        for offset in range(0, 140, 7)
    }
    leaks |= {
        1: (item_text(1).upper().replace(" ", "!!\n"), [1]),
        2: (" ".join(edited), [2]),
        3: (f"{item_text(3)} {generate_text(3, 40_000)} {item_text(4)}", [3, 4]),
        4: (f"{ITEMS[5][1]} {generate_text(4, 50)}", [5]),
        5: (item_text(30), [30]),
        6: (generate_text(6, 99) + " " + item_text(31), [31]),
    }
    clean_texts = {
        7: f"{ITEMS[30][1]} {generate_text(7, 50)}",
        8: f"{generate_text(8, 50)} {ITEMS[6][2]}",
        9: " ".join(sorted(item_text(7).split())),
        10: " ".join(item_text(31).split()[:70]),
        11: "the an " * 20,
    }
    docs_df = documents(
        spark,
        [
            *[(doc_id, text) for doc_id, (text, _) in leaks.items()],
            *clean_texts.items(),
        ],
    )
    matches_df = match_items(
        docs_df, items(spark, ITEMS + ITEMS[:3]), index_bytes=index_bytes
    ).filter("leaked")
    expected = [
        (doc_id, item_id)
        for doc_id, (_, item_ids) in leaks.items()
        for item_id in item_ids
    ]
    assert rows(matches_df.select("row_key.doc_id", "item_id")) == rows(expected)


def test_reports_overlaps_with_null_for_missing_answer(spark):
    filler = generate_text(1, 50_000)
    docs_df = documents(
        spark, [(1, f"{ITEMS[31][1]} {filler}"), (2, f"{ITEMS[0][1]} {filler}")]
    ).coalesce(1)
    overlaps_df = match_items(docs_df, items(spark)).select(
        "item_id", "question_overlap", "answer_overlap"
    )
    assert rows(overlaps_df) == rows([(31, 1.0, None), (0, 1.0, 0.0)])


def test_split_items_uses_last_sentence_or_line_as_answer(spark):
    texts = [
        "What is 2.5 + 2? Four and a half.",
        "One. Two!\nthree. ",
        "No answer here.",
        None,
    ]
    split_df = split_items(
        spark.createDataFrame(make_table(BENCHMARK, list(enumerate(texts))))
    )
    assert [row[1:] for row in sorted(split_df.collect())] == [
        ("What is 2.5 + 2? ", "Four and a half."),
        ("One. Two!\n", "three. "),
        ("No answer here.", ""),
        ("", ""),
    ]


def test_full_benchmark_dump_matches_every_item(spark):
    entries = [
        (i, generate_text(f"asked {i}", 30), generate_text(f"told {i}", 8))
        for i in range(2_000)
    ]
    dump = "\n".join(f"{question}? {answer}." for _, question, answer in entries)
    flags_df = flag_contaminated(
        documents(spark, [(1, generate_text(1, 500)), (2, dump)]), items(spark, entries)
    )
    assert contaminating_items_by_doc(flags_df) == {2: list(range(len(entries)))}


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    docs_df = documents(spark, edge_case_rows())
    shared_text = generate_text("shared", 70)
    flags_df = flag_contaminated(docs_df, items(spark, [(None, shared_text, None)]))
    expected = [
        (doc_id, shared_text in (text or "")) for doc_id, text, _ in edge_case_rows()
    ]
    assert rows(flags_df.select("doc_id", "contaminated")) == rows(expected)
    assert (
        contaminating_items_by_doc(flag_contaminated(docs_df, items(spark, []))) == {}
    )


def test_query_flags_exactly_the_documents_that_quote_an_item(spark, data_root):
    def read_normalised_texts(table_name, id_column):
        texts = read_rows(f"{data_root}/sf0.01", table_name, [id_column, "text"])
        return {
            row_id: " {} ".format(" ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in texts
        }

    benchmark = read_normalised_texts("benchmark", "item_id")
    docs = read_normalised_texts("documents", "doc_id")
    quoted_items = {
        doc_id: [n for n in benchmark if benchmark[n] in text]
        for doc_id, text in docs.items()
    }
    actual = contaminating_items_by_doc(
        queries.benchmark_contamination(spark, f"{data_root}/sf0.01")
    )
    assert actual and actual == {
        doc_id: item_ids for doc_id, item_ids in quoted_items.items() if item_ids
    }
