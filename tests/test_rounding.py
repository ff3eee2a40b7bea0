from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.marts.rounding import choose_round_ups
from ledgerspark.reports.queries import form101_rounded
from ledgerspark.schema import REPORT, REPORT_CLASSES, REPORT_SECTIONS


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(0, 9)] * 4), min_size=1, max_size=12),
    st.integers(1, 6),
)
def test_controlled_rounding_preserves_row_totals_and_bounds_column_error(rows, copies):
    remainders = np.array([(*row, -sum(row) % 10) for row in rows] * copies)
    errors = (
        10 * choose_round_ups(remainders, 10, cost=10 - 2 * remainders) - remainders
    )
    assert (abs(errors) < 10).all()
    assert (errors.sum(axis=1) == 0).all()
    assert (abs(errors.sum(axis=0)) < 10).all()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_rounded_report_reconciles_with_exact_amounts(spark, data_dir, awkward, tables):
    report_df = form101_rounded(
        spark, awkward if tables == "awkward" else str(data_dir / "sf0.01")
    )
    assert report_df.dtypes == [(field.name, field.type) for field in REPORT.fields]
    column_errors, balanced_count = Counter(), 0
    for row in report_df.collect():
        debit_sign = -1 if row.characteristic == "П" else 1
        for measure in REPORT_CLASSES:
            columns = [f"{section}_{measure}" for section in REPORT_SECTIONS]
            exact, rounded = (
                [row[prefix + column] for column in columns] for prefix in ("", "r_")
            )
            for column, amount, thousands in zip(columns, exact, rounded):
                assert (amount is None) == (thousands is None)
                if amount is not None:
                    assert (
                        thousands == int(thousands)
                        and abs(1000 * thousands - amount) < 1000
                    )
                    column_errors[row.characteristic, column] += (
                        1000 * thousands - amount
                    )
            exact_imbalance, rounded_imbalance = (
                sum(
                    sign * (amount or 0)
                    for sign, amount in zip((1, debit_sign, -debit_sign, -1), amounts)
                )
                for amounts in (exact, rounded)
            )
            assert abs(1000 * rounded_imbalance - exact_imbalance) < 1000
            balanced_count += rounded_imbalance == 0
    assert balanced_count and all(abs(error) < 1000 for error in column_errors.values())
