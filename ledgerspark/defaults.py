"""Default reporting dates and periods for the built-in queries."""

from datetime import date, datetime, time

from ledgerspark.periods import Period

DAY = date(2018, 1, 15)
RUN_DATE = date(2018, 2, 1)
MONTH = Period.month_before(RUN_DATE)
CUT_OFF = datetime.combine(RUN_DATE, time.min)
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
HISTORY = Period(date(2017, 12, 1), date(2018, 3, 31))
