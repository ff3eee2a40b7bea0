"""Validate not-null, length and unique key constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.schema import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def _build_row_constraints(table: Table) -> dict[tuple[str, str], str]:
    null_checks = {
        ("required", field.name): f"{field.name} IS NULL"
        for field in table.fields
        if field.required
    }
    length_checks = {
        ("length", field.name): f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    }
    return null_checks | length_checks


def build_constraint_report(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per table constraint with its violation count, computed in a single scan."""
    rules = _build_row_constraints(table)
    counts_by_key = df.groupBy(*table.key).agg(
        *exprs(
            "count(1) AS copies",
            *(
                f"count_if({check}) AS broken_{i}"
                for i, check in enumerate(rules.values())
            ),
        )
    )
    violation_exprs = {rule: f"broken_{i}" for i, rule in enumerate(rules)}
    if table.key:
        violation_exprs["key", ", ".join(table.key)] = "copies - 1"
    result_structs = ", ".join(
        f"struct('{rule}' AS rule, '{columns}' AS column_names, coalesce(sum({count_expr}), 0) AS violations)"
        for (rule, columns), count_expr in violation_exprs.items()
    )
    return counts_by_key.agg(
        *exprs(
            f"array({result_structs}) AS findings",
            "coalesce(sum(copies), 0) AS rows_checked",
        )
    ).selectExpr(f"'{table.name}' AS table_name", "inline(findings)", "rows_checked")


def has_constraints(table: Table) -> bool:
    return bool(table.key or _build_row_constraints(table))


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise :class:`ConstraintError` if ``df``, taken as the full contents of ``table``, violates a constraint."""
    if not has_constraints(table):
        return
    violations = build_constraint_report(df, table).where("violations > 0").collect()
    if violations:
        details = "; ".join(
            f"{row.rule} ({row.column_names}): {row.violations} rows"
            for row in violations
        )
        raise ConstraintError(
            f"Constraints of {table.qualified_name} are broken: {details}"
        )
