import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerspark import Period
from ledgerspark.functions.dates import day_array, on_days
from tests.support import day

DATES = st.dates(day("2015-01-01"), day("2020-12-31"))


@given(DATES, DATES)
def test_months_splits_period_at_month_boundaries(date_a, date_b):
    period = Period(min(date_a, date_b), max(date_a, date_b))
    assert [d for month in period.months() for d in month] == list(period)
    assert len(period.months()) == len({(d.year, d.month) for d in period})


def test_month_before_returns_previous_calendar_month():
    assert Period.month_before(day("2020-03-17")) == Period(
        day("2020-02-01"), day("2020-02-29")
    )
    assert Period.month_before(day("2018-01-01")).eve == day("2017-11-30")


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(day("2018-01-02"), day("2018-01-01"))


@pytest.mark.parametrize("numbers", [[], [3], [3, 4, 5], [5, 3, 3], [1, 9]])
def test_day_expressions_match_exactly_the_given_dates(spark, numbers):
    days = [day(f"2018-01-0{n}") for n in numbers]
    month = Period.month_of(day("2018-01-01"))
    result = spark.sql(
        f"SELECT {day_array(days)}, filter({day_array(month)}, d -> {on_days('d', days)})"
    ).first()
    assert list(result) == [sorted(set(days))] * 2


def test_runs_of_groups_consecutive_dates():
    days = [day("2018-01-31"), day("2018-02-01"), day("2018-02-03")]
    assert Period.runs_of(days[::-1]) == [Period(days[0], days[1]), Period.day(days[2])]
    assert Period.runs_of([]) == []
