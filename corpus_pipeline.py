"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns, regardless of their names. Every stage
accepts an empty table and returns no rows for it.
"""

import argparse
import hashlib
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from creditroll.llm.corpus import Corpus
from creditroll.llm.decontamination import drop_contaminated, split_items
from creditroll.llm.language_id import drop_rejected, fit_language_identifier
from creditroll.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from creditroll.llm.pseudonyms import get_secret, with_pseudonyms
from creditroll.llm.simhash import drop_near_duplicates
from creditroll.llm.tokens import get_tokenizer_path
from creditroll.session import start_session
from creditroll.sources import files
from creditroll.sources.workspace import materialize, get_or_compute_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts that match no known language.

    Null texts, empty texts and texts without letters are dropped. A null ``lang`` or id alone does not drop a row.
    """
    return drop_rejected(docs, fit_language_identifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per group of SimHashes within Hamming distance 3. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, split_items(Corpus(spark, sf_dir).benchmark))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    return with_pseudonyms(docs, get_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text is treated as empty."""
    return assign_to_sequences(
        tokenize_and_split(docs, get_tokenizer_path()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each result is written as Parquet and read by the next stage."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def prepare_corpus(spark: SparkSession, corpus_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output and the training sequences under ``output_dir``, resuming any interrupted run.

    Returns ``step, rows, path`` for the documents, each stage and the sequences. Changing the documents, benchmark,
    secret or tokenizer starts a fresh run in a new ``edition-<fingerprint>`` directory.
    """
    corpus = Corpus(spark, corpus_dir)
    run_dir = f"{output_dir}/edition-{_fingerprint_inputs(corpus)}"
    docs = corpus.documents
    paths = {"documents": corpus.path("documents")}
    for name, stage in STAGES:
        paths[name] = get_or_compute_table(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, corpus_dir)
        )
        docs = spark.read.parquet(paths[name])
    paths["sequences"] = get_or_compute_table(
        spark, f"{run_dir}/sequences", partial(assemble_sequences, docs)
    )
    step_stats = [
        (name, spark.read.parquet(path).count(), path) for name, path in paths.items()
    ]
    return spark.createDataFrame(step_stats, "step string, rows long, path string")


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="where the results are kept; name it again to resume"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    prepare_corpus(start_session(args.master), args.corpus_dir, args.output_dir).show(
        truncate=False
    )


def _fingerprint_inputs(corpus: Corpus) -> str:
    """Return a fingerprint of the run's inputs. The hash is deliberately slow to resist brute-forcing the secret."""
    tables_fingerprint = files.fingerprint_files(
        corpus.spark, corpus.path("documents"), corpus.path("benchmark")
    )
    salt = hashlib.sha256(
        tables_fingerprint.encode() + Path(get_tokenizer_path()).read_bytes()
    ).digest()
    return hashlib.pbkdf2_hmac(
        "sha256", get_secret(corpus.spark).encode(), salt, 600_000, 8
    ).hex()


if __name__ == "__main__":
    main()
