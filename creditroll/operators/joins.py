"""Skew-aware equi-joins and a null-safe join."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from creditroll.operators.sizes import (
    estimate_input_bytes,
    get_shuffle_partitions,
    will_be_broadcast,
)

MIN_BYTES_SETTING = "spark.creditroll.hotKeys.minInputBytes"
SAMPLE_SETTING = "spark.creditroll.hotKeys.sampleFraction"
_DEFAULT_MIN_BYTES = 64 * 1024 * 1024
_DEFAULT_SAMPLE = 0.01

# Hot keys are split into salt buckets of at most 1/16 of an average shuffle partition.
_DEFAULT_SAMPLE_FRACTION = 16


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return df.sample(
        fraction=float(df.sparkSession.conf.get(SAMPLE_SETTING, str(_DEFAULT_SAMPLE))),
        seed=0,
    )


class SaltedRows:
    """The many side of a many-to-one join, salted to distribute each hot key across several tasks.

    Spark's adaptive skew join optimization does not apply when the other side is an aggregate or a join on the same
    key, which is the usual case here, so hot keys are detected up front. Sampling only sets the number of salt
    buckets; every row is joined. Use this class to join the same DataFrame repeatedly, otherwise ``skew_aware_join``.

    If ``df`` is expensive to compute, pass a ``sample`` of its keys derived from ``sample_for_hot_keys`` on its input.
    If set, ``num_partitions`` is the partition count for joins that have to shuffle a large ``df``.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        sample: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> None:
        self._rows = df
        self._sample = sample
        self._tasks = num_partitions
        self._keys = [on] if isinstance(on, str) else list(on)
        min_bytes = int(
            df.sparkSession.conf.get(MIN_BYTES_SETTING, str(_DEFAULT_MIN_BYTES))
        )
        self._fits_one_task = estimate_input_bytes(df) < min_bytes

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join with a lookup table that has few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the table's rows once per slice."
            )
        if any(
            dict(lookup_df.dtypes)[key] != dict(self._rows.dtypes)[key]
            for key in self._keys
        ):
            raise TypeError(
                f"The types of {self._keys} differ between the two sides, so their hashes would too."
            )
        if how == "inner":
            return self._join_matching(lookup_df)
        if self._fits_one_task or will_be_broadcast(lookup_df):
            return self._rows.join(lookup_df, self._keys, how)
        if self._hot_keys is None:
            return self._join_shuffled(self._rows, lookup_df, self._keys, how)
        # Derive the salt from the row's values so that partitioning is deterministic across task retries.
        salt = pmod(F.hash(*self._rows.columns), "_slices")
        salted = self._with_slices(self._rows).withColumn("_salt", salt).drop("_slices")
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        replicated = (
            self._with_slices(lookup_df).withColumn("_salt", all_salts).drop("_slices")
        )
        return self._join_shuffled(
            salted, replicated, [*self._keys, "_salt"], how
        ).drop("_salt")

    def _join_shuffled(
        self, df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._tasks:
            df = df.repartition(self._tasks, *keys)
            lookup_df = lookup_df.repartition(self._tasks, *keys)
        return df.join(lookup_df, keys, how)

    def _join_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Perform an inner join in which only the lookup table can be broadcast.

        Spark estimates exploded data at one row per array, so it could broadcast far more than its threshold. A left
        join prevents this, and a null-safe filter across both sides is not optimized back into an inner join.
        """
        match_marker = F.hash(*self._keys)
        return (
            self.join(lookup_df.withColumn("_mark", match_marker), "left")
            .filter(match_marker.eqNullSafe(col("_mark")))
            .drop("_mark")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(self._hot_keys), xxhash64(*self._keys) == col("_key_hash"), "left"
        )
        return joined.withColumn("_slices", coalesce("_slices", lit(1))).drop(
            "_key_hash"
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The hash and salt bucket count of each hot key, or ``None`` if there are no hot keys.

        A key is hot if it fills more than one bucket, so the total bucket count bounds the number of hot keys
        regardless of key cardinality. At twelve bytes each they are safe to collect and broadcast. Collecting also
        ensures that both sides of the join use the same list.
        """
        spark = self._rows.sparkSession
        # When the partition count scales with the input, the bucket count must too, or buckets would exceed partitions.
        total_buckets = _DEFAULT_SAMPLE_FRACTION * max(
            get_shuffle_partitions(spark), self._tasks or 0
        )
        sample = (
            sample_for_hot_keys(self._rows.select(*self._keys))
            if self._sample is None
            else self._sample
        )
        key_counts = sample.groupBy(xxhash64(*self._keys).alias("_key_hash")).count()
        num_buckets = ceil(
            col("count") * total_buckets / key_counts.agg(F.sum("count")).scalar()
        ).cast("int")
        hot_keys = (
            key_counts.select("_key_hash", num_buckets.alias("_slices"))
            .filter(col("_slices") > 1)
            .toArrow()
        )
        return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    ``df`` is never broadcast. ``lookup_df`` is broadcast if Spark finds it small enough; otherwise hot keys are salted.
    """
    return SaltedRows(df, on, sample).join(lookup_df, how)


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys occur in a materialized batch. If the batch is small, ``df`` is not shuffled."""
    return df.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe key equality, as needed between two aggregates with the same grouping keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()]
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), join_condition, "left"
    ).drop(*right_aliases.values())
