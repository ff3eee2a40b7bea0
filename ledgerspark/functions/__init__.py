"""Helpers that build scalar expressions as Spark SQL strings.

A SQL string takes one JVM call, whereas chained ``Column`` methods take several calls each. For plans as
wide as Form 101, this reduces plan construction from seconds to milliseconds.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(text) for text in sql]


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaping quotes, backslashes, ``$`` and control characters."""
    escaped = (
        f"\\u{ord(char):04x}" if char in "'\\$" or char < " " else char for char in text
    )
    return f"'{''.join(escaped)}'"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression containing the labels whose SQL condition is true."""
    labels = ", ".join(
        f"IF({condition}, {text_literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_except(array({labels}), array(CAST(NULL AS string)))"
