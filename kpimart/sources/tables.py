"""Reading the raw source tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kpimart import config


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` opens, or nothing if no one has written it yet."""
    try:
        return read()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three fleet and ferry sources by table name."""
    return {name: read_table(spark, folder, name) for name in config.SOURCE_TABLES}


def availability(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, config.AVAILABILITY)


def utilization(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, config.UTILIZATION)


def ferry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, config.FERRY)
