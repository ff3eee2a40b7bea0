"""Controlled rounding of Form 101 for filing, preserving line balances and column totals.

Rounding each value to the nearest thousand unbalances lines (closing no longer equals opening plus movement)
and column totals. Controlled rounding (Cox and Ernst, 1982) rounds each value up or down to an adjacent whole
unit so that both are preserved. This module finds a solution that stays close to round-to-nearest.
"""

import sys
from decimal import Decimal
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerspark.functions.accounts import PASSIVE
from ledgerspark.schema import REPORT, REPORT_CLASSES, REPORT_SECTIONS

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMALS = 10
_STRONG_PREFERENCE = 100


def round_report(report: DataFrame, unit: int = 1000) -> DataFrame:
    """Return the report's 29 columns, with each ``r_`` column set to its measure in whole ``unit``s.

    Each rounded value, and each column total per month and side, differs from the exact value by less than
    one unit. Balanced lines stay balanced, and zeros and nulls are preserved. Each month and side is rounded
    in a single task, as it has only one line per ledger account regardless of account and posting volume.
    """

    def round_side(lines: pd.DataFrame) -> pd.DataFrame:
        return _round_side(lines.sort_values("ledger_account", ignore_index=True), unit)

    return report.groupBy("from_date", "characteristic").applyInPandas(
        round_side, REPORT.ddl
    )


def _round_side(lines: pd.DataFrame, unit: int) -> pd.DataFrame:
    step = unit * 10**_DECIMALS
    debit_sign = -1 if lines["characteristic"].iloc[0] == PASSIVE else 1
    signs = np.array([1, debit_sign, -debit_sign, -1], dtype=object)
    results_by_class = {}
    for currency_class in REPORT_CLASSES:
        columns = [f"{section}_{currency_class}" for section in REPORT_SECTIONS]
        terms = (
            np.vectorize(_to_scaled_int, otypes=[object])(lines[columns].to_numpy())
            * signs
        )
        # Add a fifth (slack) term to absorb any line imbalance, so that every row sums to zero.
        terms = np.column_stack([terms, -terms.sum(axis=1)])
        remainders = (terms % step).astype(np.int64)
        cost = step - 2 * remainders
        if currency_class == "total":
            # For lines with only rouble accounts, prefer rounding the total the same way as the rouble amount.
            rub_terms, rub_round_up = results_by_class["rub"]
            cost = np.where(
                terms == rub_terms,
                np.where(rub_round_up, -1, 1) * _STRONG_PREFERENCE * step,
                cost,
            )
        round_up = choose_round_ups(remainders, step, cost)
        results_by_class[currency_class] = terms, round_up
        rounded = (terms // step + round_up)[:, :-1] * signs
        for column, values in zip(columns, rounded.T):
            lines[f"r_{column}"] = [
                None if pd.isna(exact) else Decimal(value)
                for exact, value in zip(lines[column], values)
            ]
    return lines


def _to_scaled_int(figure: Decimal | None) -> int:
    numerator, denominator = (0, 1) if pd.isna(figure) else figure.as_integer_ratio()
    return numerator * 10**_DECIMALS // denominator


def choose_round_ups(remainders: np.ndarray, step: int, cost: np.ndarray) -> np.ndarray:
    """Return a mask of cells to round up, preserving row sums and changing column sums by less than ``step``.

    Each row of ``remainders`` must sum to a multiple of ``step``. The lowest-cost cells in each row are rounded
    up first; round-ups are then moved from surplus columns to deficit columns along the minimum-cost path.
    """
    can_round_up = remainders > 0
    rank = (
        np.where(can_round_up, cost, np.iinfo(np.int64).max)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    round_up = rank < remainders.sum(axis=1, keepdims=True) // step
    column_sums = remainders.astype(object).sum(axis=0)
    min_counts = column_sums // step
    max_counts = -(-column_sums // step)
    while True:
        counts = round_up.sum(axis=0)
        if (counts > max_counts).any():
            _transfer_round_up(
                round_up,
                can_round_up,
                cost,
                givers=counts > max_counts,
                takers=counts < max_counts,
            )
        elif (counts < min_counts).any():
            _transfer_round_up(
                round_up,
                can_round_up,
                cost,
                givers=counts > min_counts,
                takers=counts < min_counts,
            )
        else:
            return round_up


def _transfer_round_up(
    round_up: np.ndarray,
    can_round_up: np.ndarray,
    cost: np.ndarray,
    givers: np.ndarray,
    takers: np.ndarray,
) -> None:
    """Move one round-up from a ``givers`` column to a ``takers`` column, using in-place swaps within rows."""
    columns = range(round_up.shape[1])
    swaps = {}
    for source, target in permutations(columns, 2):
        rows = np.flatnonzero(
            round_up[:, source] & ~round_up[:, target] & can_round_up[:, target]
        )
        if rows.size:
            swap_costs = cost[rows, target] - cost[rows, source]
            swaps[source, target] = (swap_costs.min(), rows[swap_costs.argmin()])
    paths = (
        list(pairwise(nodes))
        for length in range(2, len(columns) + 1)
        for nodes in permutations(columns, length)
        if givers[nodes[0]]
        and takers[nodes[-1]]
        and all(edge in swaps for edge in pairwise(nodes))
    )
    for source, target in min(
        paths, key=lambda path: sum(swaps[edge][0] for edge in path)
    ):
        row = swaps[source, target][1]
        round_up[row, source], round_up[row, target] = False, True
