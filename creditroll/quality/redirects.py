"""Resolve retired ids, which are no longer in the catalog, to current records.

Candidates are pre-aggregated by match key before the join to retired ids, so a common name or a placeholder id
cannot cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from creditroll.jobs.outputs import Outputs
from creditroll.operators.joins import skew_aware_join
from creditroll.operators.reshape import union_by_name, union_with_source_label
from creditroll.schemas import MISSING
from creditroll.sources.workspace import materialize

REDIRECTS_TABLE = "redirects"
UNRESOLVED_TABLE = "unresolved_ids"
# Name and year columns used by the "label" match rule, keyed by id column.
_MATCH_COLUMNS = {
    "nconst": ("primaryName", "birthYear"),
    "tconst": ("primaryTitle", "startYear"),
}


def resolve_retired_ids(
    previous: DataFrame, current: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return ``retired_id, current_id, evidence, candidates`` for each retired id in ``previous`` or the crosswalk.

    The first match rule that yields candidates is used: an identical ``record``, a shared ``external_id``, or an
    identical ``label`` (name and year). ``current_id`` is set only if that rule yields exactly one candidate.
    """
    key, *fields = current.columns
    current_ids = current.select(col(key).alias("id"), lit(True).alias("present"))
    retired = skew_aware_join(
        previous.withColumnRenamed(key, "id").dropna(subset="id"),
        current_ids,
        "id",
        "left_anti",
    )
    pairs = skew_aware_join(
        crosswalk.toDF("id", "QID").dropna(subset="id").distinct(),
        current_ids,
        "id",
        "left",
    )
    retired = materialize(retired, "gone")
    pairs = materialize(pairs, "pairs")
    retired_pairs = pairs.filter(isnull("present"))
    current = current.withColumnRenamed(key, "id")

    name, year = map(col, _MATCH_COLUMNS[key])
    matches_by_rule = {
        "record": _match_by_value(retired, current, struct(*fields)),
        "external_id": _match_by_external_id(
            retired_pairs.drop("present"), pairs.dropna().drop("present")
        ),
        "label": _match_by_value(
            retired,
            current,
            when((name != MISSING) & (year != MISSING), struct(name, year)),
        ),
    }
    retired_ids = union_by_name([retired.select("id"), retired_pairs.select("id")])
    precedence = coalesce(
        array_position(lit(list(matches_by_rule)), col("evidence")),
        lit(len(matches_by_rule) + 1),
    )
    matches_by_id = union_by_name(
        [union_with_source_label("evidence", **matches_by_rule), retired_ids]
    ).groupBy(col("id").alias("retired_id"))
    return matches_by_id.agg(
        min_by(struct("evidence", "candidates", "example"), precedence).alias("first")
    ).select(
        "retired_id",
        when(col("first.candidates") == 1, col("first.example")).alias("current_id"),
        "first.evidence",
        zeroifnull("first.candidates").alias("candidates"),
    )


def write_redirects(results: DataFrame, out: Outputs) -> DataFrame:
    """Overwrite the tables of redirects and unresolved ids (zero or multiple candidates), and return their union."""
    results = materialize(results, "retired")
    is_resolved = isnotnull("current_id")
    return union_by_name(
        [
            out.store(REDIRECTS_TABLE, results.filter(is_resolved)),
            out.store(UNRESOLVED_TABLE, results.filter(~is_resolved)),
        ]
    )


def _count_candidates(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        count("*").alias("candidates"), F.min("id").alias("example")
    )


def _sum_candidates(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("candidates").alias("candidates"), F.min("example").alias("example")
    )


def _match_by_value(
    retired: DataFrame, current: DataFrame, match_key: Column
) -> DataFrame:
    """Sum candidates over each retired id's distinct match keys. A current record has one key, so is counted once."""
    retired_keys = retired.select("id", match_key.alias("value")).dropna().distinct()
    return _sum_candidates(
        skew_aware_join(
            retired_keys,
            _count_candidates(current.select("id", match_key.alias("value")), "value"),
            "value",
        ),
        "id",
    )


def _match_by_external_id(
    retired_pairs: DataFrame, current_pairs: DataFrame
) -> DataFrame:
    """Count the distinct current records that share an external id with each retired id.

    To limit fan-out, the external id with the most candidates uses a pre-aggregated count. Only the retired id's
    other external ids are joined to individual candidates.
    """
    qid_matches = skew_aware_join(
        retired_pairs, _count_candidates(current_pairs, "QID"), "QID"
    )
    qids_by_count_desc = sort_array(
        collect_list(struct("candidates", "example", "QID")), asc=False
    )
    qid_sets = materialize(
        qid_matches.groupBy("id").agg(qids_by_count_desc.alias("shared")), "shared-ids"
    )
    indexed_sets = materialize(
        qid_sets.select("shared")
        .distinct()
        .withColumn("set", monotonically_increasing_id()),
        "sets",
    )

    top_match = col("shared")[0]
    other_qids = explode(F.slice("shared.QID", 2, size("shared")))
    other_matches = indexed_sets.select(
        "set", top_match["QID"].alias("main"), other_qids.alias("QID")
    ).join(current_pairs, "QID", "left")
    other_candidates = other_matches.select(
        "set", col("main").alias("QID"), "id"
    ).distinct()
    additional_counts = _count_candidates(
        skew_aware_join(other_candidates, current_pairs, ["QID", "id"], "left_anti"),
        "set",
    )
    totals = _sum_candidates(
        union_by_name(
            [
                indexed_sets.select("set", top_match.alias("main")).select(
                    "set", "main.*"
                ),
                additional_counts,
            ]
        ),
        "set",
    )
    return skew_aware_join(qid_sets, indexed_sets.join(totals, "set"), "shared").select(
        "id", "candidates", "example"
    )
