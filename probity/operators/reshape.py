"""Reshaping: indicator rows, wide-to-long, aligned unions and target conformance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.functions.text import normalize_header

INDICATOR_COLUMNS = ("id_fornecedor", "ordem", "valor", "icone", "status")
HISTORY_COLUMNS = ("id_fornecedor", "ordem", "valor", "status")


def as_indicator(df: DataFrame, ordinal: int, valor: Column, icone: Column | None = None,
                 id_col: str = "id_fornecedor") -> DataFrame:
    """Shape one metric per supplier as an indicator row with ``status`` always 1."""
    cols = [F.col(id_col).alias("id_fornecedor"), F.lit(ordinal).cast("int").alias("ordem"),
            valor.cast("string").alias("valor")]
    if icone is not None:
        cols.append(icone.cast("int").alias("icone"))
    cols.append(F.lit(1).cast("int").alias("status"))
    return df.select(*cols)


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: dict[str, int], value_name: str = "valor",
                    ordinal_name: str = "ordem", drop_nulls: bool = True) -> DataFrame:
    """Wide to long: one row per id and metric, the metric named by its ordinal.

    ``metrics`` maps a column to its ordinal. Null values are dropped like a SQL UNPIVOT does,
    unless ``drop_nulls`` is false.
    """
    pairs = ", ".join(f"{int(o)}, `{c}`" for c, o in metrics.items())
    long = df.select(*ids, F.expr(f"stack({len(metrics)}, {pairs}) as ({ordinal_name}, {value_name})"))
    if drop_nulls:
        long = long.where(F.col(value_name).isNotNull())
    return long.withColumn(ordinal_name, F.col(ordinal_name).cast("int"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Successive appends, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """SQL UNION: matched by name, then one de-duplication over the whole result."""
    return union_all(dfs).distinct()


def union_aligned(dfs: Iterable[DataFrame], columns: Sequence[str], fill: str | None = "") -> DataFrame:
    """Align several layouts to ``columns``; a missing column is filled with ``fill``."""
    aligned = []
    for df in dfs:
        present = set(df.columns)
        aligned.append(df.select(*[
            (F.col(f"`{c}`") if c in present else F.lit(fill).cast("string")).alias(c) for c in columns
        ]))
    return union_all(aligned)


def conform(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast to a target layout: ``{target: (source, type)}``."""
    return df.select(*[F.col(f"`{src}`").cast(typ).alias(tgt) for tgt, (src, typ) in mapping.items()])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns as stored: spaces to '_' and accents removed, case and hyphens kept."""
    return df.toDF(*[normalize_header(c) for c in df.columns])
