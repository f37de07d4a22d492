"""Data-quality gates: constraint checks before publishing and reject capture during loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: Sequence[str], not_null: Sequence[str] = (),
                   parent: tuple[Sequence[str], DataFrame] | None = None, null_keys: bool = False) -> DataFrame:
    """Rows ``(regra, chave)`` for every violated constraint of ``df``.

    * ``duplicate``: a primary-key value held by more than one row;
    * ``null:<col>``: a null in a not-null (or key) column;
    * ``missing_parent``: a foreign key whose value is absent from the parent.

    ``chave`` is the key rendered as text (columns joined by '|'). With ``null_keys`` the key
    must only be unique (a null key is one more value, as in a SQL ``DISTINCT``).
    """
    parts = []
    key = list(key)

    def render(cols: Sequence[str]) -> Column:
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    if key:
        dup = df.groupBy(*key).count().where(F.col("count") > 1)
        parts.append(dup.select(F.lit("duplicate").alias("regra"), render(key).alias("chave")))
    for c in dict.fromkeys([*([] if null_keys else key), *not_null]):
        rows = df.where(F.col(c).isNull())
        parts.append(rows.select(F.lit(f"null:{c}").alias("regra"), render(key or [c]).alias("chave")))
    if parent is not None:
        cols, pdf = parent
        cols = list(cols)
        orphans = (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                   .join(pdf.select(*cols).distinct(), on=cols, how="left_anti"))
        parts.append(orphans.select(F.lit("missing_parent").alias("regra"), render(cols).alias("chave")))
    if not parts:
        return df.sparkSession.createDataFrame([], "regra string, chave string")
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def split_rejects(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(good, bad)`` by named rules that are true for a bad row.

    ``bad`` carries a ``motivos`` array with the names of every rule the row breaks, so good plus
    bad is always the input. Both sides come from one scan when the input is cached or written.
    """
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
                       lambda x: x.isNotNull())
    tagged = df.withColumn("motivos", reasons)
    good = tagged.where(F.size("motivos") == 0).drop("motivos")
    bad = tagged.where(F.size("motivos") > 0)
    return good, bad


def width_rules(widths: dict[str, int]) -> dict[str, Column]:
    """Rules that reject text longer than a target column's declared width."""
    return {f"too_long:{c}": F.length(F.col(c)) > w for c, w in widths.items()}
