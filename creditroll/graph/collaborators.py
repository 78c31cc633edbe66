"""Exact counts of each person's distinct collaborators, computed without enumerating them.

A person's collaborators are the union of the people who list each of their titles. Inclusion-exclusion gives its size
from the number of people who list each subset of those titles, at a cost independent of title popularity.

The subset count doubles with each title, so this is applied only to the *head* of each list: its most listed titles.
Two people with disjoint heads can only share a title in the *tail* of one of the lists. For a title in few tails, those
lists are paired directly with its other people. A title in many tails is flagged ``crowded`` and uses bitmap unions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    try_add,
    when,
    zeroifnull,
)

from creditroll.graph.lists import shared_title_lists
from creditroll.operators.joins import SaltedRows, skew_aware_join, sample_for_hot_keys
from creditroll.operators.pairs import symmetrize_pairs
from creditroll.operators.ranking import add_global_row_number
from creditroll.operators.reshape import union_by_name
from creditroll.operators.sizes import repartition_by_input_size, estimate_task_count
from creditroll.sources.workspace import materialize

MAX_HEAD_TITLES = 8
MAX_TAIL_FREQUENCY = 64


def count_collaborators(
    names: DataFrame,
    titles: DataFrame,
    head_titles: int = MAX_HEAD_TITLES,
    few_tails: int = MAX_TAIL_FREQUENCY,
) -> DataFrame:
    """Count each person's titles, distinct collaborators and credits that collaborators have on those titles.

    ``head_titles`` (at least 1) and ``few_tails`` only tune how work is split between methods, not the result.
    """
    head_listings = aggregate(
        F.slice(reverse("shared.people"), 1, head_titles), lit(0).cast("long"), try_add
    )
    list_columns = {"head_listings": head_listings, "shared": reverse("shared.tconst")}
    people = materialize(
        shared_title_lists(names, titles).withColumns(list_columns), "lists"
    )
    # People with the same shared titles have the same collaborators, so count them as one weighted group (``circle``).
    weighted_lists = (
        people.filter(size("shared") > 0)
        .groupBy("shared", "head_listings")
        .agg(count("*").alias("weight"))
    )
    groups = materialize(
        weighted_lists.withColumn("circle", monotonically_increasing_id()), "circles"
    )
    groups = groups.withColumn("head", F.slice("shared", 1, head_titles))

    entries = materialize(_entries(groups, head_titles, few_tails), "entries")
    terms = [
        _count_single_title_overlaps(groups, entries),
        _count_head_overlaps(groups, head_titles),
        _count_tail_overlaps(entries),
    ]
    if not entries.filter("crowded").isEmpty():
        terms.append(_count_bitmap_overlaps(entries, people, groups))
    cross_group_counts = (
        union_by_name(terms).groupBy("circle").agg(F.sum("others").alias("others"))
    )
    collaborators = (col("weight") - 1 + zeroifnull("others")).alias("collaborators")
    counts_by_list = groups.join(cross_group_counts, "circle", "left").select(
        "shared", collaborators
    )
    counts_by_person = skew_aware_join(people, counts_by_list, "shared", "left").select(
        "nconst", "titles", "collaborators", "shared_credits"
    )
    return names.select("nconst").join(counts_by_person, "nconst", "left").fillna(0)


def _count_single_title_overlaps(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the single-title terms: all listings of each head title, minus the group's own and those in tails."""
    head_terms = groups.select(
        "circle", (col("head_listings") - col("weight") * size("head")).alias("others")
    )
    in_tails = entries.filter(col("in_head") & isnotnull("in_tails"))
    return union_by_name(
        [head_terms, in_tails.select("circle", (-col("in_tails")).alias("others"))]
    )


def _count_head_overlaps(groups: DataFrame, head_titles: int) -> DataFrame:
    """Return the signed inclusion-exclusion terms for subsets of two or more head titles.

    Summed with ``_count_single_title_overlaps``, they count the people in other groups with an overlapping head.
    Sharing three or more titles implies sharing at least three pairs, so only those groups need larger subsets.
    """

    def explode_pairs(df: DataFrame) -> DataFrame:
        first_titles = df.select(
            "circle", "weight", "head", posexplode("head").alias("index", "first")
        )
        title_pairs = first_titles.withColumn(
            "second", explode(F.slice("head", col("index") + 2, head_titles))
        )
        return title_pairs.select(
            "circle", "weight", concat_ws(",", "first", "second").alias("subset")
        )

    def explode_larger_subsets(df: DataFrame) -> DataFrame:
        masks = sequence(lit(1), F.pow(lit(2), size("head")).cast("int") - 1)
        subset_titles = [
            when(getbit("mask", lit(index)) == 1, get("head", index))
            for index in range(head_titles)
        ]
        with_masks = df.withColumn("mask", explode(masks)).filter(bit_count("mask") > 2)
        return with_masks.select(
            "circle", "weight", concat_ws(",", *subset_titles).alias("subset")
        )

    pair_terms = (
        _inclusion_exclusion_terms(groups, explode_pairs)
        .groupBy("circle")
        .agg(F.sum("others"), count("*"))
    )
    pair_terms = materialize(pair_terms.toDF("circle", "others", "pairs"), "pair-terms")
    candidate_groups = _filter_groups(
        groups.select("circle", "weight", "head"), pair_terms.filter(col("pairs") > 2)
    )
    return union_by_name(
        [
            pair_terms.drop("pairs"),
            _inclusion_exclusion_terms(
                materialize(candidate_groups, "close-circles"), explode_larger_subsets
            ),
        ]
    )


def _inclusion_exclusion_terms(
    groups: DataFrame, explode_subsets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the people in other groups who share each subset: positive for odd subset sizes, negative for even."""
    by_subset = repartition_by_input_size(
        explode_subsets(groups).drop("circle"), "subset"
    ).groupBy("subset")
    subset_counts = by_subset.agg(
        F.sum("weight").alias("holders"), count("*").alias("circles")
    )
    shared_subsets = materialize(
        subset_counts.filter(col("circles") > 1).drop("circles"), "holders"
    )
    terms = SaltedRows(
        explode_subsets(groups),
        "subset",
        explode_subsets(sample_for_hot_keys(groups)),
        estimate_task_count(groups),
    ).join(shared_subsets)
    sign = size(split("subset", ",")) % 2 * 2 - 1
    return terms.select(
        "circle", (sign * (col("holders") - col("weight"))).alias("others")
    )


def _filter_groups(groups: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join groups to the selected ids. The ids are materialized so Spark can decide whether to broadcast them."""
    return groups.join(
        materialize(selected.select("circle").distinct(), "chosen"),
        "circle",
        "left_semi",
    )


def _entries(groups: DataFrame, head_titles: int, few_tails: int) -> DataFrame:
    """Return one row per group and title, for groups with a title that appears in any list's tail.

    ``in_tails`` counts the people with the title in their tail. A list's *front* is its head plus ``crowded`` titles.
    """

    def explode_titles(df: DataFrame) -> DataFrame:
        return df.select(
            "circle",
            "weight",
            size("shared").alias("length"),
            posexplode("shared").alias("index", "tconst"),
        ).withColumn("in_head", col("index") < head_titles)

    tails_by_title = (
        explode_titles(groups.filter(size("shared") > head_titles))
        .filter(~col("in_head"))
        .groupBy("tconst")
    )
    tail_counts = materialize(
        tails_by_title.agg(
            count("*").alias("tails"), F.sum("weight").alias("in_tails")
        ),
        "tails",
    )
    salted_titles = SaltedRows(
        explode_titles(groups).select("circle", "tconst"),
        "tconst",
        explode_titles(sample_for_hot_keys(groups)),
    )
    matched_groups = materialize(
        _filter_groups(
            groups.drop("head"), salted_titles.join(tail_counts, "left_semi")
        ),
        "involved",
    )
    is_frequent = zeroifnull("tails") > few_tails
    flags = {
        "crowded": is_frequent,
        "paired": isnotnull("tails") & ~is_frequent,
        "in_front": col("in_head") | is_frequent,
    }
    return (
        skew_aware_join(explode_titles(matched_groups), tail_counts, "tconst", "left")
        .withColumns(flags)
        .drop("index", "tails")
    )


def _count_bitmap_overlaps(
    entries: DataFrame, people: DataFrame, groups: DataFrame
) -> DataFrame:
    """For each group, count the people with an overlapping front (head plus ``crowded`` titles) but a disjoint head.

    This is the cardinality of the union of front bitmaps minus that of the union of head bitmaps. Each bitmap covers
    a bucket of 32,768 people, and a group reads only the buckets where a ``crowded`` title can add collaborators.
    """
    frequent_entries = entries.filter("crowded")
    matched_people = skew_aware_join(
        people,
        groups.join(frequent_entries, "circle", "left_semi").select("shared", "circle"),
        "shared",
    )
    indexed_people = add_global_row_number(
        matched_people.select("circle", "nconst"), ["circle", "nconst"], "number"
    )
    bit_positions = indexed_people.select(
        "circle", bitmap_bucket_number("number"), bitmap_bit_position("number")
    )
    front_entries = entries.filter("in_front").select("circle", "tconst", "in_head")
    by_title_bucket = (
        bit_positions.toDF("circle", "range", "bit")
        .join(front_entries, "circle")
        .groupBy("tconst", "range")
    )
    bitmaps = by_title_bucket.agg(
        bitmap_construct_agg("bit").alias("in_fronts"),
        bitmap_construct_agg(when(col("in_head"), col("bit"))).alias("in_heads"),
        bool_and("in_head").alias("only_heads"),
    )
    bitmaps = materialize(bitmaps, "bitmaps")

    candidate_buckets = frequent_entries.join(bitmaps, "tconst").filter(
        ~(col("in_head") & col("only_heads"))
    )
    lookup_keys = materialize(
        candidate_buckets.select("circle", "range")
        .distinct()
        .join(front_entries, "circle"),
        "ranges",
    )
    head_bitmap = when(col("in_head"), col("in_heads"))
    additional_count = bitmap_count(bitmap_or_agg("in_fronts")) - bitmap_count(
        bitmap_or_agg(head_bitmap)
    )
    # Bitmaps are small on disk but large in memory, so hint a sort-merge join to prevent an automatic broadcast.
    by_group_bucket = skew_aware_join(
        lookup_keys, bitmaps.hint("merge"), ["tconst", "range"]
    ).groupBy("circle", "range")
    return by_group_bucket.agg(additional_count.alias("others")).drop("range")


def _count_tail_overlaps(entries: DataFrame) -> DataFrame:
    """For each group, return the size of every other group that shares a title with it but has a disjoint front.

    Such a title is in at most ``few_tails`` tails, so the pair count is bounded by ``few_tails`` times the listings.
    Front overlap is checked by looking up the titles of the shorter list.
    """
    group_struct = struct("length", "circle", "weight")
    infrequent_entries = entries.filter("paired")
    tail_groups = (
        infrequent_entries.filter(~col("in_head"))
        .groupBy("tconst")
        .agg(collect_list(group_struct).alias("tails"))
    )
    candidate_pairs = skew_aware_join(infrequent_entries, tail_groups, "tconst").select(
        group_struct.alias("a"), explode("tails").alias("b")
    )
    canonical_pairs = (
        candidate_pairs.filter(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    pairs = materialize(canonical_pairs.distinct(), "meetings")

    front_entries = entries.filter("in_front").select(
        group_struct.alias("member"), "tconst"
    )
    shorter_list_titles = pairs.join(front_entries.toDF("a", "tconst"), "a")
    already_counted = shorter_list_titles.join(
        front_entries.toDF("b", "tconst"), ["b", "tconst"], "left_semi"
    )
    return symmetrize_pairs(
        pairs.join(already_counted, ["a", "b"], "left_anti")
    ).select("a.circle", col("b.weight").alias("others"))
