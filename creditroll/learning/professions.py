"""Predict a person's main profession from their name and titles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    collect_list,
    count_distinct,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    right,
    sort_array,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from creditroll.learning.holdout import is_train, subset
from creditroll.learning.traits import trait, with_career_traits
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_by_name
from creditroll.operators.sizes import get_shuffle_partitions
from creditroll.schemas import MISSING
from creditroll.sources.workspace import materialize

SMOOTHING = 0.05
# Maximum model size (traits x labels, eight bytes per cell) to broadcast as a dense matrix.
MATRIX_CELLS = 8_000_000
_SCORE_BATCH_SIZE = 50_000

# Bias term added to every person so that every label gets a score. No real trait contains a comma.
_BIAS_TRAIT = ","


def predict_professions(
    names: DataFrame, titles: DataFrame, matrix_cells: int = MATRIX_CELLS
) -> DataFrame:
    """Return each person's first listed profession (``label``), the ``predicted`` one and its ``confidence``.

    The model is naive Bayes, stored as a table to support any number of labels. A model that fits in
    ``matrix_cells`` is broadcast and scores people without a shuffle; a larger one is joined to each distinct trait
    set, with the same result. The model uses the profession field only for training labels, never as a feature.
    """
    profession = substring_index("primaryProfession", ",", 1)
    given_name = substring_index(trim("primaryName"), " ", 1)
    suffixes = array(
        *[trait("ending", right(given_name, lit(length))) for length in (1, 2)]
    )
    labelled = with_career_traits(names, titles).withColumn(
        "label", when(~profession.isin("", MISSING), profession)
    )
    derived_cols = {
        "subset": subset("nconst", "label"),
        "traits": sort_array(array_union("traits", suffixes)),
    }
    people = materialize(
        labelled.withColumns(derived_cols).select(
            "nconst", "subset", "label", "traits"
        ),
        "people",
    )

    weights = _fit_log_weights(people.filter(is_train()))
    if (
        0
        < weights.agg(count_distinct("trait") * count_distinct("label")).first()[0]
        <= matrix_cells
    ):
        scored_df = _classify_by_matrix(people, weights)
    else:
        scored_df = skew_aware_join(
            people,
            _classify(people.select("traits").distinct(), weights),
            "traits",
            "left",
        )
    return scored_df.select(
        "nconst",
        "subset",
        "label",
        "predicted",
        zeroifnull("confidence").alias("confidence"),
    )


def _fit_log_weights(train_df: DataFrame) -> DataFrame:
    """Return ``trait, label, weight, per_trait`` rows that give a label's log-score when summed over a person's traits.

    A label's ``_BIAS_TRAIT`` row holds its prior and the log-probability of a trait never observed with that label.
    Each observed trait's row holds the increase over that baseline.
    """
    pairs = train_df.select("label", _explode_traits())
    counts = materialize(pairs.groupBy("trait", "label").count(), "counts")
    is_prior = col("trait") == _BIAS_TRAIT
    n_traits = counts.filter(~is_prior).select("trait").distinct().count()
    observed = counts.filter(~is_prior).select(
        "trait", "label", log1p(col("count") / SMOOTHING).alias("weight")
    )
    priors = counts.groupBy(lit(_BIAS_TRAIT).alias("trait"), "label").agg(
        log(F.sum(when(is_prior, col("count")))).alias("weight"),
        log(
            SMOOTHING / (F.sum(when(~is_prior, col("count"))) + SMOOTHING * n_traits)
        ).alias("per_trait"),
    )
    return materialize(union_by_name([observed, priors]), "weights")


def _classify(trait_sets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``traits, predicted, confidence`` (the posterior probability). Ties resolve to the smallest label."""
    indexed_sets = materialize(
        trait_sets.withColumn("set", monotonically_increasing_id()), "trait-sets"
    )
    # The join has a large fan-out, so fix the partition count rather than derive it from the input size.
    repartitioned = indexed_sets.repartition(
        get_shuffle_partitions(indexed_sets.sparkSession), "set"
    )
    exploded = repartitioned.select(
        "set", F.size("traits").alias("size"), _explode_traits()
    )
    cost = F.round(-F.sum(col("weight") + col("size") * zeroifnull("per_trait")), 9)
    costs = (
        exploded.join(weights, "trait", "left")
        .groupBy("set", "label")
        .agg(cost.alias("cost"))
    )

    best = F.min(when(isnotnull("label"), struct("cost", "label")))
    ranked = costs.groupBy("set").agg(
        best.alias("best"), collect_list("cost").alias("costs")
    )
    sum_exp = aggregate(
        "costs", lit(0.0), lambda acc, x: acc + exp(col("best.cost") - x)
    )
    scored = ranked.select("set", "best.label", try_divide(lit(1), sum_exp)).toDF(
        "set", "predicted", "confidence"
    )
    return indexed_sets.join(scored, "set", "left").drop("set")


def _classify_by_matrix(people: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``traits`` with the same predictions as ``_classify``, without creating a row per trait and label."""
    table = weights.toArrow()
    traits = pc.unique(table["trait"])
    labels = pc.unique(table["label"]).sort()
    row_idx = pc.index_in(table["trait"], traits).to_numpy()
    col_idx = pc.index_in(table["label"], labels).to_numpy()
    # The last row stays zero and represents traits not seen in training.
    matrix = np.zeros((len(traits) + 1, len(labels)))
    matrix[row_idx, col_idx] = table["weight"].to_numpy()
    per_trait = np.bincount(col_idx, table["per_trait"].fill_null(0).to_numpy())
    broadcast_model = people.sparkSession.sparkContext.broadcast(
        (traits, labels, matrix, per_trait)
    )
    chunk_size = max(_SCORE_BATCH_SIZE // len(labels), 1)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits, labels, matrix, per_trait = broadcast_model.value
        priors = matrix[traits.index(_BIAS_TRAIT).as_py()]
        for batch in batches:
            sizes = pc.list_value_length(batch["traits"]).to_numpy()
            trait_idx = (
                pc.index_in(batch["traits"].flatten(), traits)
                .fill_null(len(traits))
                .to_numpy()
            )
            starts = sizes.cumsum() - sizes
            best_label_idx = np.empty(len(batch), int)
            confidence = np.empty(len(batch))
            for size in np.unique(sizes):
                same_size_idx = np.flatnonzero(sizes == size)
                for chunk in np.split(
                    same_size_idx, range(chunk_size, len(same_size_idx), chunk_size)
                ):
                    scores = np.tile(priors + size * per_trait, (len(chunk), 1))
                    for offset in range(size):
                        scores += matrix[trait_idx[starts[chunk] + offset]]
                    scores = scores.round(9)
                    best_label_idx[chunk] = scores.argmax(axis=1)
                    confidence[chunk] = 1 / np.exp(
                        scores - scores.max(axis=1, keepdims=True)
                    ).sum(axis=1)
            scored_batch = batch.drop_columns("traits").append_column(
                "predicted", labels.take(best_label_idx)
            )
            yield scored_batch.append_column("confidence", pa.array(confidence))

    prediction_cols = {
        "predicted": lit(None).cast("string"),
        "confidence": lit(None).cast("double"),
    }
    return people.mapInArrow(
        classify_batches, people.drop("traits").withColumns(prediction_cols).schema
    )


def _explode_traits() -> Column:
    return explode(array_append("traits", _BIAS_TRAIT)).alias("trait")
