"""Read corpus tables from a folder and assign their documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}")
