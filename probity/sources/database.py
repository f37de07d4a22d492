"""Database sources over JDBC, including banded extraction of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_database(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """A table, or a query result (text starting with SELECT), from a database over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    return reader.load()


def band_predicates(bands: list[int], key: str, width: int) -> list[str]:
    """One inclusive range predicate per occupied band of ``key`` (see ``item_key_bands``)."""
    return [f"{key} BETWEEN {b * width} AND {b * width + width - 1}" for b in bands]


def scan_key_bands(spark: SparkSession, url: str, table: str, key: str, width: int, bands: list[int],
                   properties: dict | None = None) -> DataFrame:
    """Read a large table in key bands, one partition per occupied band, all in parallel.

    ``bands`` are the occupied band numbers (a small list: one per ``width`` ids). Each becomes
    one JDBC partition, so the bands are read concurrently instead of one after another.
    """
    return spark.read.jdbc(url, table, predicates=band_predicates(bands, key, width), properties=properties or {})


def scan_key_range(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int, partitions: int,
                   properties: dict | None = None) -> DataFrame:
    """Read a table split into ``partitions`` equal key ranges between ``lower`` and ``upper``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
