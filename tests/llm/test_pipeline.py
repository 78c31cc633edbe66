"""Test the pipeline end to end, and each stage and query on edge cases, conflicting column names and empty tables."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from creditroll.llm import queries
from creditroll.llm.corpus import BROADCAST_SETTING, Corpus
from creditroll.llm.pseudonyms import SECRET_SETTING
from creditroll.llm.tokens import get_tokenizer_path
from tests.helpers import rows, settings
from tests.llm.corpora import (
    make_document_table,
    edge_case_rows,
    generate_text,
    write_corpus,
)

QUERIES = [
    queries.quality_verdicts,
    queries.chunk_dedup,
    queries.benchmark_contamination,
    queries.suffix_array_dedup,
    queries.simhash_groups,
    queries.language_predictions,
    queries.importance_sample,
    queries.pseudonymised_texts,
    queries.packed_pieces,
    queries.language_model_scores,
]
CONFLICTING_COLUMN_NAMES = "row row_key key count score kept length offset block group draw verdict words stratum quality a.b".split()


@pytest.fixture(autouse=True)
def secret(spark):
    with settings(spark, {SECRET_SETTING: "made up for the tests"}):
        yield


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    docs = make_document_table(edge_case_rows())
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.array([name, None, name] * (len(docs) // 3)))
    labels = [(1, 1, 0), (1, 1, 0), (8, 0, None), (None, None, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        docs,
        labels,
        [(1, generate_text("shared", 70)), (None, None), (2, "")],
    )


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("bare"), make_document_table([]))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, as_if_large):
    # The email address is fictitious.
    benchmark_item = generate_text("item", 40)
    email = "ann.lee@mail.example.com"
    clean_texts = {i: generate_text(i, 30 + 20 * i) for i in range(60)}
    dirty_docs = [
        (100, generate_text(100, 80, "ru"), None),
        (101, None),
        (102, clean_texts[50]),
        (103, clean_texts[59] + " the end"),
        (104, f"{generate_text(104, 50)} {benchmark_item} {generate_text(-104, 50)}"),
        (105, f"{generate_text(105, 60)} {email}"),
        (106, f"{generate_text(106, 60)} {email}"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        make_document_table([*clean_texts.items(), *dirty_docs]),
        benchmark=[(1, benchmark_item)],
    )

    token_ids_by_doc = {}
    with settings(spark, {BROADCAST_SETTING: "0"}):
        for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
            token_ids_by_doc.setdefault(piece.doc_id, []).extend(
                np.frombuffer(piece.ids, "<u4").tolist()
            )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    [pseudonym] = {texts.pop(doc_id).split()[-1] for doc_id in (105, 106)}
    assert texts == clean_texts and pseudonym != email and len(pseudonym) == len(email)


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        ("near_dedup", [1, 2, 5, 6, 7, 8, 9, 9, None, -5, 12]),
        ("decontamination", [2, 3, 4, 5, 6, 8, 8, 9, None, -5, 12]),
        ("pii", [doc_id for doc_id, *_ in edge_case_rows()]),
    ],
)
def test_stages_preserve_all_columns_of_edge_case_rows(spark, odd_dir, stage, kept_ids):
    docs_df = Corpus(spark, odd_dir).documents
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, odd_dir)
    assert result_df.dtypes == docs_df.dtypes and rows(result_df) <= rows(docs_df)
    assert rows(result_df.select("doc_id")) == rows([(doc_id,) for doc_id in kept_ids])


def test_language_stage_drops_texts_without_letters(spark, odd_dir):
    docs_df = Corpus(spark, odd_dir).documents
    result_df = corpus_pipeline.keep_known_languages(spark, docs_df, odd_dir)
    assert result_df.dtypes == docs_df.dtypes and rows(result_df) <= rows(docs_df)
    assert (
        {1, 7, 8, None}
        <= {row.doc_id for row in result_df.collect()}
        <= {1, 5, 6, 7, 8, 9, None, -5}
    )


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_every_edge_case_row_despite_conflicting_columns(
    spark, odd_dir, query
):
    result_df = query(spark, odd_dir)
    per_doc_df = (
        result_df.filter("piece = 0") if "piece" in result_df.columns else result_df
    )
    assert rows([(row.doc_id,) for row in per_doc_df.collect()]) == rows(
        [row[:1] for row in edge_case_rows()]
    )


def test_packing_stage_handles_edge_case_rows(spark, odd_dir):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, Corpus(spark, odd_dir).documents, odd_dir
    )
    assert pieces_df.filter("piece = 0").count() == len(edge_case_rows())


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, bare_dir, query):
    assert query(spark, bare_dir).collect() == []
