"""Queries that run each operator on a full corpus directory with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from creditroll.llm.chunk_dedup import remove_repeated_chunks
from creditroll.llm.corpus import Corpus, broadcast_if_small
from creditroll.llm.decontamination import flag_contaminated, split_items
from creditroll.llm.importance import fit_log_ratios, resample
from creditroll.llm.language_id import fit_language_identifier, identify_languages
from creditroll.llm.lm_scoring import fit_recurrent_model, score_documents
from creditroll.llm.packing import tokenize_and_split, assign_to_sequences
from creditroll.llm.pseudonyms import get_secret, pseudonymise
from creditroll.llm.quality_rules import apply_quality_rules
from creditroll.llm.simhash import near_duplicate_groups
from creditroll.llm.suffix_dedup import remove_repeated_substrings
from creditroll.llm.tokens import get_tokenizer_path


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds calibrated for its language."""
    corpus = Corpus(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(corpus.documents, corpus.labels, stratum="lang")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", "severity", "leniency"
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of previously seen chunks and return each document's remaining text with removal metrics."""
    deduplicated = remove_repeated_chunks(Corpus(spark, data_dir).documents)
    return deduplicated.select(
        *_removal_metrics(), "n_chunks", col("kept").cast("string").alias("text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark test items and report the matching items."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(corpus.documents, split_items(corpus.benchmark))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal metrics and a hash of the remainder."""
    deduplicated = remove_repeated_substrings(
        Corpus(spark, data_dir).documents, min_bytes=50
    )
    return deduplicated.select(
        *_removal_metrics(), sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming radius 3)."""
    groups = near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one of four folds held out."""
    docs = Corpus(spark, data_dir).documents
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance score and whether resampling selects it.

    The target set is the documents labelled good and not toxic. The sampling fraction equals their share of the
    labelled documents.
    """
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    target = docs.join(
        broadcast_if_small(corpus.labels.filter(is_target).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    fraction = corpus.labels.agg(
        coalesce(avg(is_target.cast("int")), lit(1.0))
    ).first()[0]
    return resample(
        docs, fit_log_ratios(target, docs), size=round(fraction * docs.count())
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report what was replaced."""
    return pseudonymise(Corpus(spark, data_dir).documents, get_secret(spark))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(Corpus(spark, data_dir).documents, get_tokenizer_path())
    return assign_to_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one of seven folds held out."""
    docs = Corpus(spark, data_dir).documents
    held_out = _is_held_out(folds=7)
    model = fit_recurrent_model(docs.filter(~held_out))
    extra_cols = {
        "held_out": held_out,
        "train_tokens": lit(model.n_tokens).cast("long"),
    }
    scored = score_documents(docs, model).withColumns(extra_cols)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _removal_metrics() -> list[Column | str]:
    n_removed = col("n_bytes") - length("kept")
    return [
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
    ]
