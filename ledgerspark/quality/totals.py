"""Control totals for reconciling two copies of a table without joining them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs

# Summable expressions for non-numeric types: string length, or days or seconds since the Unix epoch.
_MEASURES = {
    "string": "length({0})",
    "date": "unix_date({0})",
    "timestamp_ntz": "86400L * unix_date(date({0})) + 3600 * hour({0}) + 60 * minute({0}) + extract(SECOND FROM {0})",
}


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, distinct count and exact sum in a single scan."""
    cell_structs = (
        f"""struct('{name}' AS column_name, CAST({name} AS string) AS value,
                   CAST({_MEASURES.get(dtype, "{0}").format(name)} AS decimal(38,8)) AS measure, true AS is_cell)"""
        for name, dtype in df.dtypes
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        df.selectExpr(f"inline(array({', '.join(cell_structs)}))")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *exprs(
                "count(is_cell) AS row_count",
                "count(is_cell) - count(value) AS null_count",
                "count(DISTINCT value) AS distinct_count",
                "coalesce(sum(measure), 0) AS control_total",
            )
        )
    )
