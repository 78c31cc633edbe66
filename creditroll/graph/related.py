"""Exact top-N similar titles, ranked by the Jaccard similarity of their sets of people.

Pairs that occur in a short list are counted directly. All other pairs come from long lists, whose titles
``creditroll.graph.cohorts`` groups into cohorts. All titles in a cohort have the same long-list overlap with any other
title, so only the cohort's few least listed titles can be among that title's top matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, lit, size

from creditroll.graph.cohorts import SHORT_LIST, CoListings, cohort_overlaps
from creditroll.graph.lists import shared_title_lists
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.ranking import top_n_per_group
from creditroll.operators.reshape import union_by_name
from creditroll.sources.workspace import materialize

MIN_SHARED_PEOPLE = 2


def find_related_titles(
    names: DataFrame, titles: DataFrame, top_n: int = 5, short_list: int = SHORT_LIST
) -> DataFrame:
    """For each title, return the ``top_n`` most similar titles that share at least two people with it.

    ``short_list`` only tunes how work is split between the two methods, not the result.
    """
    title_lists = shared_title_lists(names, titles).select(
        col("shared").alias("titles")
    )
    co_listings = CoListings(
        materialize(title_lists.filter(size("titles") > 1), "lists"), short_list
    )
    overlaps = materialize(_compute_candidate_overlaps(co_listings), "overlaps")
    has_min_overlap = col("shared") >= MIN_SHARED_PEOPLE
    long_list_candidates = _select_cohort_candidates(
        co_listings.members, overlaps.filter(has_min_overlap), top_n
    )
    candidates = union_by_name(
        [co_listings.totals(overlaps).filter(has_min_overlap), long_list_candidates]
    )
    pairs = candidates.groupBy("a", "b").agg(F.max("shared").alias("shared"))

    scored = pairs.select(
        "a.tconst",
        col("b.tconst").alias("related_tconst"),
        col("shared").alias("shared_people"),
        (col("shared") / (col("a.people") + col("b.people") - col("shared"))).alias(
            "similarity"
        ),
    )
    ranked = top_n_per_group(
        scored,
        ["tconst"],
        [desc("similarity"), "related_tconst"],
        top_n,
        "related_rank",
    )
    return ranked.select(
        "tconst", "related_rank", "related_tconst", "shared_people", "similarity"
    )


def _compute_candidate_overlaps(co_listings: CoListings) -> DataFrame:
    """Compute ``cohort_overlaps`` for at least the cohort pairs that share two people or a short-list pair.

    A single person's list cannot meet the overlap threshold alone, so it is pruned from pair generation for cohorts
    where it is the longest list. This avoids the largest expansions. Each cohort pair can lose at most one common
    list this way, which is recovered with a lookup.
    """
    is_pruned = (col("list") == col("longest")) & (col("weight") < MIN_SHARED_PEOPLE)
    short_list_pairs = co_listings.short_pairs.select("cohort", "other").dropna()
    partial_overlaps = union_by_name(
        [cohort_overlaps(co_listings.holdings.filter(~is_pruned)), short_list_pairs]
    )
    pairs = materialize(
        partial_overlaps.groupBy("cohort", "other").agg(
            F.sum("shared").alias("shared")
        ),
        "meetings",
    )

    def find_pruned_overlaps(cohort_col: str, other_col: str) -> DataFrame:
        pruned_lists = co_listings.holdings.filter(is_pruned).select(
            col("cohort").alias(cohort_col), "list"
        )
        other_lists = co_listings.holdings.select(
            col("cohort").alias(other_col), "list"
        )
        return skew_aware_join(pairs, pruned_lists, cohort_col).join(
            other_lists, [other_col, "list"], "left_semi"
        )

    undercounted_pairs = (
        union_by_name(
            [
                find_pruned_overlaps("cohort", "other"),
                find_pruned_overlaps("other", "cohort"),
            ]
        )
        .select("cohort", "other")
        .distinct()
    )
    all_overlaps = union_by_name(
        [pairs, undercounted_pairs.withColumn("shared", lit(1))]
    )
    return all_overlaps.groupBy("cohort", "other").agg(F.sum("shared").alias("shared"))


def _select_cohort_candidates(
    members: DataFrame, overlaps: DataFrame, top_n: int
) -> DataFrame:
    """Return ``a, b, shared`` for each title ``b`` that could be a top match for ``a`` based on long lists alone."""
    # Keep one extra candidate: a title may be in its own cohort's top N, and self-matches are dropped.
    top_members = top_n_per_group(members, ["cohort"], ["title"], top_n + 1, "place")
    top_titles_by_cohort = top_members.groupBy(col("cohort").alias("other")).agg(
        collect_list("title").alias("leaders")
    )
    cohort_candidates = skew_aware_join(
        overlaps, top_titles_by_cohort, "other"
    ).withColumn("b", explode("leaders"))
    top_candidates = top_n_per_group(
        cohort_candidates, ["cohort", "shared"], ["b"], top_n + 1, "place"
    ).select("cohort", "b", "shared")
    candidates = skew_aware_join(
        members.select("cohort", col("title").alias("a")), top_candidates, "cohort"
    )
    return candidates.filter(col("a") != col("b")).drop("cohort")
