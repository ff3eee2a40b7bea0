"""Temperature sampling: resample a corpus to spread a token budget more evenly across its sources.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of 1 preserves the
original distribution, and 0 makes it uniform. Each source is sampled for as many full epochs as its quota allows,
and the remainder is filled from a random permutation of its blocks. Everything runs as DataFrame operations, and
texts are only shuffled if there are too many sources to broadcast.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.llm.stages import row_struct, workspace
from ledgerspark.operators.running import running_totals
from ledgerspark.operators.skew import join_lookup
from ledgerspark.staging import materialize

WORD_COUNT = r"regexp_count(text, r'\S+')"

_HALVINGS_PER_JOB, _JOBS_PER_SEARCH = 5, 4
# Null-safe join key, so that rows with a null source also match.
_SOURCE_KEY = "coalesce('=' || source, '') AS source_key"
_BLOCK = "pmod(draw, n_blocks)"


class _MixtureStats(NamedTuple):
    """Statistics for one exponent: the unnormalised weight sum, the weight entropy and the maximum epoch count."""

    exponent: float
    total: float
    entropy: float
    epochs: float


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a corpus. ``sources`` holds each source's ``n_tokens``, ``weight`` and token ``quota``."""

    exponent: float
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        entropy: float = 0.98,
        max_epochs: float = 4.0,
        budget: int | None = None,
        tokens: str = WORD_COUNT,
        block_rows: int = 1024,
        seed: int = 0,
    ) -> Mixture:
        """Plan a mixture using the largest exponent whose weights reach ``entropy``, as a fraction of the maximum.

        The exponent is increased, up to 1, if a source would be repeated more than ``max_epochs`` times to fill
        the ``budget``, which defaults to the corpus size. ``tokens`` is a SQL expression for a row's token count;
        null counts as 0. Rows with a null ``source`` form their own source, and sources without tokens are excluded.
        """
        if not 0 <= entropy <= 1 or max_epochs <= 0 or (budget or 0) < 0:
            raise ValueError(
                "The entropy must be from 0 to 1, the epochs positive and the budget not negative"
            )
        with workspace(docs.sparkSession) as persist_result:
            n_tokens_expr = f"greatest(CAST({tokens} AS bigint), 0) AS n_tokens"
            doc_sizes = materialize(
                docs.selectExpr(_SOURCE_KEY, "source", _random_key(seed), n_tokens_expr)
            )
            source_sizes = materialize(
                doc_sizes.groupBy("source_key", "source")
                .agg(
                    *exprs(
                        "sum(n_tokens) AS n_tokens",
                        f"ceil(count(1) / {block_rows}) AS n_blocks",
                    )
                )
                .where("n_tokens > 0")
            )
            n_sources, n_tokens = source_sizes.selectExpr(
                "count(1)", "coalesce(sum(n_tokens), 0)"
            ).first()
            budget = n_tokens if budget is None else budget
            stats = _MixtureStats(1.0, n_tokens, 0.0, 0.0)
            if n_sources > 1:
                stats = _choose_exponent(
                    source_sizes, budget, entropy * math.log(n_sources), max_epochs
                )
            quotas = materialize(
                source_sizes.selectExpr(
                    "*", f"pow(n_tokens, {stats.exponent}D) / {stats.total}D AS weight"
                )
                .selectExpr("*", f"CAST(round(weight * {budget}) AS bigint) AS quota")
                .selectExpr(
                    "*",
                    "quota DIV n_tokens AS whole_epochs",
                    "quota % n_tokens AS room",
                )
            )
            return cls(
                stats.exponent,
                persist_result(
                    quotas.join(
                        _partial_epoch_cutoffs(doc_sizes, quotas, seed), "source_key"
                    )
                ),
                seed,
            )

    def draw(self, docs: DataFrame, annotated: bool = True) -> DataFrame:
        """Sample the planned corpus, emitting each row once per epoch in which it is selected, if any.

        A source never exceeds its quota, and falls short by less than the next row's token count. Rows with the
        same source, ``doc_id`` and ``text`` are sampled together, and rows without tokens follow their block.
        If ``annotated``, four columns are added or replaced: the source's ``weight``, the zero-based ``epoch``,
        the row's ``block``, and a ``position`` sort key that randomly orders the blocks of all sources.
        """
        partial_epoch_position = _position(self.seed, "whole_epochs")
        sampled = (
            join_lookup(
                docs.select(row_struct(), *exprs(_SOURCE_KEY, _random_key(self.seed))),
                self.sources,
                ["source_key"],
            )
            .selectExpr(
                "*",
                f"array({partial_epoch_position}, draw) < array(cut_position, cut_draw) AS is_before_cut",
            )
            .selectExpr("*", "whole_epochs + int(is_before_cut) AS times")
            .selectExpr(
                "*", "explode(IF(times > 0, sequence(0L, times - 1), array())) AS epoch"
            )
        )
        extra_columns = {
            "weight": "weight",
            "epoch": "epoch",
            "block": _BLOCK,
            "position": _position(self.seed, "epoch"),
        }
        extra_columns = extra_columns if annotated else {}
        return sampled.select(
            *(
                F.col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in extra_columns
            ),
            *(F.expr(sql).alias(name) for name, sql in extra_columns.items()),
        )


def _random_key(seed: int) -> str:
    """Return SQL for a seeded hash that determines a row's block and its order within the block."""
    return f"xxhash64({seed}, doc_id, text) AS draw"


def _position(seed: int, epoch: str) -> str:
    return f"xxhash64({seed}, source_key, {epoch}, {_BLOCK})"


def _choose_exponent(
    source_sizes: DataFrame, budget: int, entropy: float, max_epochs: float
) -> _MixtureStats:
    """Find the largest exponent that reaches ``entropy``, then increase it if needed to respect ``max_epochs``.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    entropy_bound, _ = _bisect(
        source_sizes, budget, 0.0, lambda stats: stats.entropy < entropy - 1e-12
    )
    if entropy_bound.epochs <= max_epochs:
        return entropy_bound
    return _bisect(
        source_sizes,
        budget,
        entropy_bound.exponent,
        lambda stats: stats.epochs <= max_epochs,
    )[1]


def _bisect(
    source_sizes: DataFrame,
    budget: int,
    low: float,
    predicate: Callable[[_MixtureStats], bool],
) -> tuple[_MixtureStats, _MixtureStats]:
    """Return stats for the two exponents in [``low``, 1] that bracket the point where ``predicate`` becomes true.

    If the predicate never changes, the same endpoint is returned twice. The number of sources is unbounded, so
    the aggregation runs in Spark, with each job evaluating all midpoints of several bisection steps.
    """
    high, n_steps = 1.0, 1 << _HALVINGS_PER_JOB
    for _ in range(_JOBS_PER_SEARCH):
        exponents = F.lit(
            [low + (high - low) * step / n_steps for step in range(n_steps + 1)]
        )
        aggregates = (
            source_sizes.select(
                "n_tokens", F.explode(F.array_distinct(exponents)).alias("exponent")
            )
            .selectExpr("*", "pow(n_tokens, exponent) AS mass")
            .groupBy("exponent")
            .agg(
                *exprs(
                    "sum(mass)",
                    "ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass)",
                    f"max(mass / n_tokens) * {budget} / sum(mass)",
                )
            )
        )
        stats = sorted(_MixtureStats(*row) for row in aggregates.collect())
        boundary = bisect_left(stats, True, key=predicate)
        lower = stats[max(boundary - 1, 0)]
        upper = stats[min(boundary, len(stats) - 1)]
        if lower == upper:
            break
        low, high = lower.exponent, upper.exponent
    return lower, upper


def _partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the block and row at which each source's final, partial epoch would exceed its quota."""
    positioned_docs = join_lookup(
        doc_sizes.drop("source"),
        quotas.drop("source", "n_tokens"),
        ["source_key"],
        "inner",
    ).selectExpr(
        "source_key",
        "draw",
        "n_tokens",
        "room",
        f"{_position(seed, 'whole_epochs')} AS position",
    )

    def find_cutoff(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        """Return each source's first ``order_col`` group that exceeds the quota, and the quota left before it."""
        totals = materialize(
            df.groupBy(*keys, order_col, "room").agg(
                *exprs("sum(n_tokens) AS n_tokens")
            )
        )
        return (
            running_totals(totals, keys, [order_col], {"so_far": "n_tokens"})
            .where("so_far > room AND so_far - n_tokens <= room")
            .selectExpr(*keys, order_col, "room - (so_far - n_tokens) AS room")
        )

    block_keys = ["source_key", "position"]
    cutoff_blocks = materialize(
        find_cutoff(positioned_docs, ["source_key"], "position")
    )
    cutoff_rows = find_cutoff(
        join_lookup(positioned_docs.drop("room"), cutoff_blocks, block_keys, "inner"),
        block_keys,
        "draw",
    )
    return cutoff_rows.selectExpr(
        "source_key", "position AS cut_position", "draw AS cut_draw"
    )
