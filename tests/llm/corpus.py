"""Small synthetic corpora for the tests."""

import random
from itertools import accumulate, product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plain_sql import load_sql
from tests.support import collect_sorted_rows

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
_SYLLABLES = {
    "aa": "th er on an re ing ly st ou wh",
    "bb": "sch ung ei ä ü ber en tz ge ach",
    "cc": "жи ло ка му ре не да ст",
}


class TextGenerator:
    """Generate text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language: str = "aa", seed: int = 0) -> None:
        self.random = random.Random(seed)
        syllables = _SYLLABLES[language].split()
        self.vocabulary = [
            "".join(parts)
            for size in range(1, 5)
            for parts in product(syllables, repeat=size)
        ]
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self.vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
        words = text.split()
        for index, word in zip(
            self.random.sample(range(len(words)), n_edits), self.words(n_edits)
        ):
            words[index] = word
        return " ".join(words)


def table(rows: list[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd. name"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_query_matches_sql(
    query, spark: SparkSession, folder: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
        expected = connection.sql(load_sql(query.__name__))
        result = query(spark, str(folder))
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == sort_rows(expected.fetchall())
