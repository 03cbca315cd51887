"""Read the tables a job needs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.session import configure
from meterwise.tables import read_table


def store_and_ledger(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, base, "usage_store"), read_table(spark, base, "source_ledger")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, name)
