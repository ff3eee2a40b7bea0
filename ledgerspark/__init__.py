"""A bank's ledger warehouse on Spark: CSV loads, turnover and balance marts, Form 101 and its validation checks."""

from ledgerspark.marts.books import Books
from ledgerspark.periods import Period
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse

__all__ = ["Books", "Period", "TableFolder", "Warehouse"]
