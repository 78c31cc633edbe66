"""A Bloom filter that drops most of a large table's rows with no matching batch key before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from creditroll.operators.reshape import union_by_name
from creditroll.sources.workspace import materialize

MAX_FILTER_WORDS = 1 << 19


class KeyBloomFilter:
    """Single-hash Bloom filter over batch keys. Pass each batch as a keyword argument named after its key column.

    The bitmap holds at most ``words`` 64-bit words regardless of batch size, so it is safe to broadcast. Larger batches
    only produce more false positives, which the subsequent exact join removes.
    """

    def __init__(self, words: int = MAX_FILTER_WORDS, **batches: DataFrame) -> None:
        self._words, self._keys = words, list(batches)
        bit_masks = union_by_name(
            batch.select(self._word(key), _bit_mask(key)).toDF("_word", "_bits")
            for key, batch in batches.items()
        )
        self._bits = materialize(
            bit_masks.groupBy("_word").agg(bit_or("_bits").alias("_bits")), "sieve"
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key in any batch, plus possible false positives."""
        flagged = df.withColumn("_passes", lit(False))
        for key in self._keys:
            joined = flagged.join(
                broadcast(self._bits), self._word(key) == col("_word"), "left"
            )
            might_match = col("_passes") | (
                zeroifnull("_bits").bitwiseAND(_bit_mask(key)) != 0
            )
            flagged = joined.select(*df.columns, might_match.alias("_passes"))
        return flagged.filter("_passes").drop("_passes")

    def _word(self, key: str) -> Column:
        return pmod(shiftright(xxhash64(key), 6), lit(self._words))


def _bit_mask(key: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(xxhash64(key), lit(64)).cast("int")
    )
