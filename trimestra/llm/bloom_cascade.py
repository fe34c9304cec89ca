"""Bloom filter cascades, built and probed with Spark SQL functions.

Following Larisch et al., "CRLite" (2017), the first filter holds the member keys, the second holds
the first filter's false positives, the third holds the members that are false positives of the
second, and so on until none remain. Membership tests are exact for every key in the universe. The
size is proportional to the number of members and only logarithmic in the size of the universe.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from trimestra.storage import materialize, scratch_scope

# Filters are embedded in the query plan. This limit allows roughly ten million member keys.
MAX_FILTER_BYTES = 32 << 20

# Each level costs a Spark job, so use a rate below the space-optimal one to get fewer levels.
_FALSE_POSITIVE_RATE = 1 / 32


def _bit_index(key: Column, level: int, probe: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(level), probe, key), 64 * num_words)


def _probe_indices(count: int) -> Column:
    return sequence(lit(1), lit(count))


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a bit array stored as 64-bit ``words``, with ``probes`` hashes per key."""

    level: int
    probes: int
    words: list[int]

    def may_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter, with false positives but no false negatives."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit_index = _bit_index(key, self.level, probe, len(self.words))
            return (
                getbit(words[shiftright(bit_index, 6)], (bit_index % 64).cast("int"))
                == 1
            )

        return forall(_probe_indices(self.probes), is_bit_set)


def _build_filter(
    keys: DataFrame, count: int, error_rate: float, level: int
) -> BloomFilter:
    num_probes = math.ceil(-math.log2(error_rate))
    num_words = math.ceil(count * num_probes / math.log(2) / 64)
    if 8 * num_words > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {count} keys exceeds {MAX_FILTER_BYTES} bytes")
    bit_index = _bit_index(col("key"), level, col("probe"), num_words)
    set_bits = keys.withColumn("probe", explode(_probe_indices(num_probes))).select(
        bit_index.alias("bit")
    )
    nonzero_words = set_bits.groupBy(expr("bit div 64")).agg(
        expr("bit_or(1L << int(bit % 64))")
    )
    words = [0] * num_words
    for index, word in nonzero_words.collect():
        words[index] = word
    return BloomFilter(level, num_probes, words)


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe that the cascade was built from."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Later levels reject earlier levels' false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade for ``members`` within ``universe``. Both must have a ``key`` column.

    Duplicate keys are allowed. The universe is counted and filtered without repartitioning. Only
    its keys that pass the first level are shuffled, after being deduplicated within each task.
    """
    levels: list[BloomFilter] = []
    with scratch_scope(members.sparkSession):
        included, excluded = materialize(
            members.select("key").distinct()
        ), universe.select("key")
        while count := included.count():
            error_rate = min(_FALSE_POSITIVE_RATE, count / (excluded.count() + 1))
            levels.append(_build_filter(included, count, error_rate, len(levels)))
            positives = excluded.filter(levels[-1].may_contain(col("key"))).distinct()
            included, excluded = (
                materialize(positives.join(included, "key", "left_anti")),
                included,
            )
    return BloomCascade(levels)
