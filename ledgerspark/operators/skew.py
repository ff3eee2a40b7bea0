"""Skew-aware joins for tables dominated by a hot key, such as a settlement account.

Two session settings tune them: ``spark.ledgerspark.broadcastRows`` is the maximum row count for broadcasting
a lookup, and ``spark.ledgerspark.hotKeyRows`` is the minimum row count for salting a key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.runtime import count_input_rows

BROADCAST_ROWS = "spark.ledgerspark.broadcastRows"
HOT_KEY_ROWS = "spark.ledgerspark.hotKeyRows"

_SAMPLES_PER_HOT_KEY = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, "500000"))


def fits_broadcast(lookup: DataFrame, growth: int = 1) -> bool:
    """Check whether a narrow table is within the broadcast row limit, trying Parquet footers before a full count.

    Footers do not account for exploded rows, so ``growth`` must be the maximum output rows per input row.
    """
    limit = int(lookup.sparkSession.conf.get(BROADCAST_ROWS, "1000000"))
    input_rows = count_input_rows(lookup)
    return (
        input_rows is not None and input_rows * growth <= limit
    ) or lookup.count() <= limit


def build_salt_count_expr(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Build a SQL expression for each key's number of salt buckets, or return ``None`` if there are no hot keys.

    A key is hot if it reaches the row threshold and would fill at least half a shuffle partition, which bounds
    the number of hot keys. Counts are estimated from a small sample. The expression only affects partitioning,
    so a missed hot key or a hash collision cannot change query results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(df))
    max_hot_keys = 2 * get_shuffle_partitions(df)
    hash_expr = f"xxhash64({', '.join(keys)})"
    sample = df.selectExpr(f"{hash_expr} AS key_hash").sample(fraction, seed=0)
    sample_counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(
        get_hot_key_threshold(df) * fraction, sample_counts.pop(None, 0) / max_hot_keys
    )

    # Round salt counts up to powers of four so the expression needs only a few set lookups per row.
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in sample_counts.items():
        if count >= threshold:
            hashes_by_salt_count[
                4 ** math.ceil(1 + math.log(count / threshold, 4))
            ].append(f"{key_hash}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None


@dataclass(frozen=True)
class LookupJoin:
    """Joins lookup tables, which have few rows per key, to a fact table that may be skewed.

    Lookups known to be small enough are broadcast. Larger ones use a salted shuffle join: each hot key's fact
    rows are spread across salt buckets according to its size, and its lookup rows are replicated to each bucket.
    """

    keys: tuple[str, ...]
    broadcast: bool = False
    salts: str | None = None

    @classmethod
    def plan(
        cls, facts: DataFrame, keys: Sequence[str], lookups_fit: bool
    ) -> LookupJoin:
        """Choose a join strategy. ``lookups_fit`` is the :func:`fits_broadcast` result for the lookups to join."""
        if lookups_fit:
            return cls(tuple(keys), broadcast=True)
        return cls(tuple(keys), salts=build_salt_count_expr(facts, keys))

    def on(self, key: str) -> LookupJoin:
        """Reuse this plan and its hot key values for a single join key with a different name."""
        return LookupJoin(
            (key,),
            self.broadcast,
            self.salts and self.salts.replace(f"({self.keys[0]})", f"({key})"),
        )

    @property
    def salt(self) -> str:
        return "_".join(["_salt", *self.keys])

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, self.salt] if self.salts else list(self.keys)

    def salted(self, facts: DataFrame) -> DataFrame:
        """Salt hot keys by input partition ID, which also spreads identical rows and is stable on retry."""
        if not self.salts or self.salt in facts.columns:
            return facts
        return facts.selectExpr(
            "*", f"pmod(spark_partition_id(), {self.salts}) AS {self.salt}"
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        where: str = "true",
    ) -> DataFrame:
        """Join on the keys and ``where``. The salt column is kept so the next lookup join can reuse the shuffle."""
        if self.salts:
            lookup = lookup.selectExpr(
                "*", f"explode(sequence(0, {self.salts} - 1)) AS {self.salt}"
            )
        key_aliases = {key: f"_lookup_{key}" for key in self.join_keys}
        lookup = lookup.withColumnsRenamed(key_aliases)
        key_condition = " AND ".join(
            f"{key} = {alias}" for key, alias in key_aliases.items()
        )
        condition = F.expr(f"{key_condition} AND ({where})")
        joined_df = self.salted(facts).join(
            F.broadcast(lookup) if self.broadcast else lookup, condition, how
        )
        return joined_df.drop(*key_aliases.values())


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Plan and apply a :class:`LookupJoin` for a single lookup."""
    join_plan = LookupJoin.plan(facts, keys, fits_broadcast(lookup))
    return join_plan.join(facts, lookup, how).drop(join_plan.salt)


def join_shuffled(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`join_lookup`, but skip the broadcast size check, for lookups that grow with the fact table."""
    join_plan = LookupJoin.plan(facts, keys, lookups_fit=False)
    return join_plan.join(facts, lookup, how).drop(join_plan.salt)
