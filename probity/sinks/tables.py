"""Table writes: full refresh, append by name, delimited export and clustered layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def overwrite_table(df: DataFrame, target: str) -> None:
    """Full refresh of a catalog table (replaces its rows)."""
    df.write.mode("overwrite").saveAsTable(target)


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Full refresh of a path-based table."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_table(df: DataFrame, target: str) -> None:
    """Append by column name (``saveAsTable``), never by position as ``insertInto`` would."""
    df.write.mode("append").saveAsTable(target)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", quote_all: bool = False, header: bool = True) -> None:
    """UTF-8 delimited export, one folder of part files."""
    (df.write.mode("overwrite").option("sep", sep).option("header", header).option("quoteAll", quote_all)
     .option("encoding", "UTF-8").csv(path))


def write_clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrameWriter:
    """A writer whose files are range-partitioned and sorted by the lookup ``keys``.

    This replaces the target database's lookup indexes: Parquet min/max statistics on sorted
    files let a filter on the keys skip most row groups, and range partitioning keeps each key
    range in few files. The ranges are drawn over the keys followed by a hash of the row, so a
    key holding a large share of the rows spans several ranges (and tasks) instead of one, while
    each file stays sorted by the keys. Without ``partitions`` adaptive execution sizes the ranges
    (merging small ones toward its advisory partition size).
    """
    atomic = [f.name for f in df.schema.fields if not isinstance(f.dataType, (MapType, ArrayType, StructType))]
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in atomic])
    ranged = (df.repartitionByRange(partitions, *keys, spread) if partitions
              else df.repartitionByRange(*keys, spread))
    return ranged.sortWithinPartitions(*keys).write


def write_bucketed(df: DataFrame, target: str, keys: Sequence[str], buckets: int) -> None:
    """A catalog table bucketed and sorted by ``keys``: later joins and aggregations on the keys
    with the same bucket count read it without a shuffle."""
    (df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(target))
