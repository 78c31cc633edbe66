"""Language identification: fit one character model per language and predict the one with the lowest cross-entropy.

A text is rejected if its cross-entropy under the best model is far above that language's baseline. The rejection
threshold is calibrated on all held-out labelled texts.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    greatest,
    least,
    lit,
    median,
    percentile,
)

from creditroll.llm.corpus import (
    broadcast_if_small,
    doc_id,
    add_package_to_worker_path,
    deterministic_uniform,
    utf8_bytes,
)
from creditroll.llm.kneser_ney import (
    CharacterNgrams,
    NgramLevel,
    cross_entropies,
    fit_model,
)
from creditroll.llm.texts import iter_slices
from creditroll.sources.workspace import materialize

UNDETERMINED = "und"

_LEVEL_SCHEMA = "lang string, level long, ngrams array<long>, shares array<double>, contexts array<long>, backoffs array<double>"
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"
_SCORE_BATCH_BYTES = 1 << 20
_MAX_LANGUAGES = 10_000
# Cap the fraction of each language's texts used for training, so that some are held out for calibration.
_MAX_TRAIN_FRACTION = 0.8
# Length in characters at which a text's cross-entropy has twice the variance of a very long text's.
_SHORT_TEXT_LENGTH = 64
# Texts within this many bits per character of the baseline are never rejected, even if calibration variance is low.
_MIN_TOLERANCE = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and baseline cross-entropies, with the rejection threshold for excess cross-entropy."""

    models: dict[str, list[NgramLevel]]
    order: int
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = np.inf

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a binary array; see ``identify_languages``."""
        ngrams = CharacterNgrams(texts, self.order)
        languages = list(self.models) or [UNDETERMINED]
        lengths = np.diff(ngrams.offsets)
        entropies = cross_entropies(list(self.models.values()) or [[]], ngrams)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_determined = ngrams.has_letter & bool(self.models)
        # Characters are far from independent, so scale the evidence by the square root of the text length.
        confidence = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
        baselines = np.array(
            [self.usual_bits.get(language, np.nan) for language in languages]
        )
        columns = {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(is_determined, best_index, len(languages))
            ),
            "score": confidence * is_determined,
            "cross_entropy": pa.array(min_entropy, mask=~is_determined),
            "n_scored": lengths,
            "rejected": ~is_determined
            | (
                _excess_entropy(min_entropy, baselines[best_index], lengths)
                > self.tolerance
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    bytes_per_language: int = 2_000_000,
    max_sample_bytes: int = 64_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The models are fitted on a deduplicated sample of whole texts: ``bytes_per_language`` per language, or an equal
    share of ``max_sample_bytes`` if that is smaller, rounded up to a whole text. This bounds the size of the training
    tasks and the broadcast. The held-out texts calibrate the rejection threshold, so that at most
    ``false_rejection_rate`` of them are rejected.
    """
    add_package_to_worker_path(labelled_df.sparkSession)
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts_df = valid_df.select(
        col("lang").cast("string"),
        utf8_bytes(),
        deterministic_uniform("text").alias("draw"),
    )
    sizes_df = texts_df.groupBy("lang").agg(
        F.sum(F.length("text")).alias("bytes"), F.min("draw").alias("least_draw")
    )
    sizes_df = materialize(sizes_df, "languages")
    n_languages = sizes_df.count()
    if n_languages > _MAX_LANGUAGES:
        raise ValueError(f"lang has {n_languages} values, too many to be languages.")
    byte_budget = max(
        1, min(bytes_per_language, max_sample_bytes // max(n_languages, 1))
    )
    sample_rate = greatest(
        least(byte_budget / col("bytes"), lit(_MAX_TRAIN_FRACTION)), "least_draw"
    )
    joined_df = texts_df.join(broadcast_if_small(sizes_df), "lang")
    flagged_df = joined_df.select(
        "lang", "text", "draw", (col("draw") <= sample_rate).alias("sampled")
    )

    identifier = LanguageIdentifier(
        _fit_models(flagged_df.filter("sampled").distinct(), order, byte_budget), order
    )
    return _calibrate(
        identifier, flagged_df.filter(~col("sampled")), false_rejection_rate
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id, lang_pred, score, cross_entropy, n_scored, rejected`` for each row, using only its full text.

    ``lang_pred`` is the best-matching language even if the text is ``rejected``; ties are broken by ascending name.
    ``score`` ranges from 0 to 1, and ``cross_entropy`` is in bits per character over the ``n_scored`` characters.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every text if the
    identifier has no models. Duplicate rows and null ids get no special handling, and extra columns are ignored.
    """
    return docs.select(
        doc_id(), _predict_language(docs.sparkSession, identifier).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(docs.sparkSession, identifier)["rejected"])


def _predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    add_package_to_worker_path(spark)
    identifier_bc = spark.sparkContext.broadcast(identifier)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                identifier_bc.value.judge(texts[rows])
                for rows in iter_slices(texts, _SCORE_BATCH_BYTES)
            ]
        )

    return predict_udf(utf8_bytes())


def _fit_models(
    sample_df: DataFrame, order: int, byte_budget: int
) -> dict[str, list[NgramLevel]]:
    def fit_language(group: pa.Table) -> pa.Table:
        language = group["lang"][0].as_py()
        levels = enumerate(fit_model(group["text"].combine_chunks(), order))
        return pa.Table.from_pylist(
            [{"lang": language, "level": n, **level._asdict()} for n, level in levels]
        )

    bytes_before = F.sum(F.length("text")).over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.length("text")
    train_df = sample_df.withColumn("bytes_before", bytes_before).filter(
        col("bytes_before") < byte_budget
    )
    levels = (
        train_df.select("lang", "text")
        .groupBy("lang")
        .applyInArrow(fit_language, _LEVEL_SCHEMA)
        .toArrow()
    )
    levels = levels.sort_by([("lang", "ascending"), ("level", "ascending")])
    models = {}
    for row, language in enumerate(levels["lang"].to_pylist()):
        models.setdefault(language, []).append(
            NgramLevel(
                *(levels[name][row].values.to_numpy() for name in NgramLevel._fields)
            )
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the per-language baselines and the rejection threshold on held-out texts.

    Values are rounded to 0.01 bits before computing quantiles, which keeps the aggregation state small and the
    result reproducible.
    """
    scored_df = holdout_df.select(
        _predict_language(holdout_df.sparkSession, identifier).alias("verdict")
    ).select("verdict.*")
    scored_df = materialize(scored_df, "calibration").filter(~col("rejected"))
    baselines_df = scored_df.groupBy("lang_pred").agg(
        median(F.round("cross_entropy", 2))
    )
    baselines = dict(baselines_df.collect())
    if not baselines:
        return identifier
    baseline_map = create_map(
        *[lit(value) for pair in baselines.items() for value in pair]
    )
    excess = _excess_entropy(
        col("cross_entropy"), baseline_map[col("lang_pred")], col("n_scored")
    )
    quantile = (
        scored_df.agg(percentile(ceil(excess * 100), 1 - false_rejection_rate)).first()[
            0
        ]
        / 100
    )
    # Languages never predicted during calibration default to the highest (most lenient) baseline.
    baselines = dict.fromkeys(identifier.models, max(baselines.values())) | baselines
    return replace(
        identifier, usual_bits=baselines, tolerance=max(quantile, _MIN_TOLERANCE)
    )


def _excess_entropy(
    entropy: Column | np.ndarray,
    baseline: Column | np.ndarray,
    length: Column | np.ndarray,
) -> Column | np.ndarray:
    """Return the bits per character above the baseline, scaled down for short texts, which have higher variance."""
    return (entropy - baseline) * (length / (length + _SHORT_TEXT_LENGTH)) ** 0.5
