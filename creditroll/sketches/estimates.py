"""Approximate distinct counts, quantiles, frequent items and set similarity using Spark's built-in sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from creditroll.functions.numbers import decade_label
from creditroll.operators.pairs import generate_group_pairs
from creditroll.operators.reshape import aggregate_with_subtotals
from creditroll.schemas import PROFESSION
from creditroll.sources.workspace import materialize

# 2^13 HyperLogLog registers use 8 KB with about 1% error. 2^12 theta entries use 32 KB and estimate Jaccard
# similarity to within about 0.01. Quantiles have a rank error of at most 0.1% of the row count.
HLL_BITS = 13
THETA_BITS = 12
QUANTILE_ACCURACY = 1000

_MERGE_GROUPS = 512
_SKETCHES_PER_BLOCK = 32


def reach_summaries(profession_listings: DataFrame) -> DataFrame:
    """Compute the exact credit count and HLL sketches of people and titles per profession and decade."""
    return profession_listings.groupBy(
        PROFESSION, decade_label("iYear").alias("decade")
    ).agg(
        count("*").alias("credits"),
        hll_sketch_agg("nconst", HLL_BITS).alias("people_sketch"),
        hll_sketch_agg("tconst", HLL_BITS).alias("titles_sketch"),
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct people and titles from sketches, with subtotals. The input may be a union of several runs."""
    return aggregate_with_subtotals(
        summaries,
        PROFESSION,
        "decade",
        F.sum("credits").alias("credits"),
        hll_sketch_estimate(hll_union_agg("people_sketch")).alias("approx_people"),
        hll_sketch_estimate(hll_union_agg("titles_sketch")).alias("approx_titles"),
    )


def estimate_year_quantiles(profession_listings: DataFrame) -> DataFrame:
    """Count credits with a release year and estimate the p10, p50 and p90 years per profession."""
    quantiles = percentile_approx("iYear", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        profession_listings.filter(isnotnull("iYear"))
        .groupBy(PROFESSION)
        .agg(
            count("*").alias("credits"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["year_p10", "year_p50", "year_p90"])
            ],
        )
    )


def estimate_frequent_titles(mentions: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all title ids whose fraction of total mentions exceeds ``support``, in a single pass.

    No id below ``support / 2`` is returned: the frequent-items sketch is sized to keep the frequency error under
    ``support / 4``. Sketches are merged in two stages so that no task receives one from every input split.
    """
    max_tracked = lit(math.ceil(12 / support))
    top_k = lit(math.ceil(2 / support))
    partial_sketches = mentions.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("tconst"), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    item_counts = merged.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)), "total"
    )
    frequent_items = item_counts.filter(col("count") >= 0.75 * support * col("total"))
    return frequent_items.toDF("tconst", "approx_mentions", "total_mentions")


def estimate_title_overlap(profession_listings: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of title sets for each pair of professions, pairing only their sketches."""
    sketch = theta_sketch_agg(xxhash64("tconst"), THETA_BITS)
    title_sketches = profession_listings.groupBy(PROFESSION).agg(sketch.alias("titles"))
    pairs = generate_group_pairs(
        materialize(title_sketches, "sketches"), [], PROFESSION, _SKETCHES_PER_BLOCK
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.titles", "b.titles")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.titles", "b.titles", THETA_BITS + 1)
    )
    return pairs.select(
        col("a")[PROFESSION].alias("profession_a"),
        col("b")[PROFESSION].alias("profession_b"),
        least(intersection_size / union_size, lit(1.0)).alias("approx_similarity"),
    )
