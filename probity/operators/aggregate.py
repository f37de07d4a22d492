"""Aggregation building blocks.

All aggregates here are partial-aggregatable (Spark combines map-side before the shuffle), so a
key holding a large share of the rows does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str, alias: str | None = None) -> DataFrame:
    """Latest non-null ``date`` per key (null when all are null)."""
    return df.groupBy(*keys).agg(F.max(date).alias(alias or f"{date}_max"))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key, remaining columns as tie-breakers.

    Uses ``min`` over a struct instead of a ranking window, so it aggregates map-side and a key
    with many rows costs no more than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in df.columns
                                                         if c not in keys])


def string_aggregate(df: DataFrame, key: str | Sequence[str], text: str, alias: str, sep: str = ", ",
                     distinct: bool = True) -> DataFrame:
    """Join the (distinct) values of ``text`` per key, in ascending order; null when there are none."""
    keys = [key] if isinstance(key, str) else list(key)
    values = F.collect_set(text) if distinct else F.collect_list(text)
    joined = F.array_join(F.array_sort(values), sep)
    return df.groupBy(*keys).agg(F.when(F.size(values) > 0, joined).alias(alias))


def key_bands(df: DataFrame, key: str, width: int) -> DataFrame:
    """Distinct occupied bands of an integer key with their inclusive bounds."""
    if width <= 0:
        raise ValueError("band width must be positive")
    w = int(width)
    # Exact floor division on longs (no detour through doubles).
    band = F.expr(f"(`{key}` - pmod(`{key}`, {w})) div {w}")
    return (df.select(band.cast("bigint").alias("band")).where(F.col("band").isNotNull()).distinct()
            .select("band", (F.col("band") * F.lit(width)).cast("bigint").alias("lo"),
                    (F.col("band") * F.lit(width) + F.lit(width - 1)).cast("bigint").alias("hi")))


def profile_widths(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Longest value (in characters) of each text column, in one pass; null for all-null columns."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                       if f.dataType.simpleString() == "string"]
    widths = df.agg(*[F.max(F.length(F.col(f"`{c}`"))).cast("int").alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return widths.select(F.expr(f"stack({len(cols)}, {pairs}) as (coluna, max_len)"))


def exact_small_distinct(df: DataFrame, keys: Sequence[str], columns: dict[str, Column], threshold: int,
                         precision: int = 18, subsets: dict[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Approximate distinct counts per key that are exact for small groups.

    A HyperLogLog sketch with ``2**precision`` registers per key and column, built from ordinary
    aggregations instead of one dense buffer per group:

    1. every non-null value is hashed (``xxhash64``); the top ``precision`` bits pick a register
       and the trailing zeros of the remaining bits give its rank. Rows are grouped on
       (key, column, register), keeping the largest rank and the smallest and largest value. A
       group therefore ships at most one row per filled register, and a key holding a large share
       of the rows is spread over all its registers rather than sent to one task.
    2. the registers are folded per key into linear counting (while empty registers remain and
       the estimate is below five times the register count) or the HyperLogLog estimate. With the
       default precision the relative standard error is below 0.5 %.

    A register whose smallest and largest value are equal holds exactly one value, so a key and
    column without any shared register are counted exactly (the number of filled registers).
    Keys with a shared register and an estimate below ``threshold`` are recounted exactly from
    their own rows; they are few, since a shared register is unlikely while a group is small.
    ``columns`` maps an output name to the expression whose distinct non-null values are counted;
    a key whose values are all null gets 0. ``subsets`` maps further output names to
    ``(column name, condition)``: the distinct values of that column on rows where the condition
    holds. A subset rides on its column's registers (the same value always lands in the same
    register with the same rank), so it adds conditional aggregates, not rows; each column takes
    at most one subset. Outputs come in the order of ``columns`` then ``subsets``.
    """
    if not 4 <= precision <= 24:
        raise ValueError("precision must be between 4 and 24")
    subsets = subsets or {}
    bases = list(columns)
    flags = {}
    for name, (base, condition) in subsets.items():
        if base not in columns or base in flags:
            raise ValueError(f"subset {name} needs its own column among {bases}")
        flags[base] = F.coalesce(condition, F.lit(False))
    keys = list(keys)
    m = float(1 << precision)
    rest = 64 - precision
    alpha = 0.7213 / (1 + 1.079 / m)
    types = {f.dataType for f in df.select(*[e.alias(n) for n, e in columns.items()]).schema.fields}
    same_type = len(types) == 1
    value_type = types.pop() if same_type else "string"

    def entry(i: int, value: Column, flag: Column) -> Column:
        v = value if same_type else value.cast("string")
        h = F.xxhash64(v)
        low = h.bitwiseAND(F.lit((1 << rest) - 1))
        rank = F.when(low == 0, F.lit(rest + 1)).otherwise(F.round(F.log2(low.bitwiseAND(-low))).cast("int") + 1)
        return F.struct(F.lit(i).alias("c"), F.shiftrightunsigned(h, rest).cast("int").alias("r"),
                        rank.cast("int").alias("rank"), v.alias("v"), flag.alias("f"))

    entries = [entry(i, e, flags.get(n, F.lit(False))) for i, (n, e) in enumerate(columns.items())]
    # One entry per row with column -1 keeps every key, also those whose values are all null.
    marker = F.struct(F.lit(-1).alias("c"), F.lit(0).alias("r"), F.lit(0).alias("rank"),
                      F.lit(None).cast(value_type).alias("v"), F.lit(False).alias("f"))
    long = (df.select(*keys, F.inline(F.array(marker, *entries)))
            .where((F.col("c") < 0) | F.col("v").isNotNull()))
    f = F.col("f")
    registers = long.groupBy(*keys, "c", "r").agg(
        F.max("rank").alias("rank"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.max(F.when(f, F.col("rank"))).alias("rank_s"), F.min(F.when(f, F.col("v"))).alias("lo_s"),
        F.max(F.when(f, F.col("v"))).alias("hi_s"))
    # Every output: (name, column index, register columns, exact expression).
    outputs = [(n, i, ("rank", "lo", "hi"), columns[n]) for i, n in enumerate(bases)]
    outputs += [(n, bases.index(base), ("rank_s", "lo_s", "hi_s"), F.when(flags[base], columns[base]))
                for n, (base, _) in subsets.items()]

    def present(i: int, rank: str) -> Column:
        return (F.col("c") == i) & F.col(rank).isNotNull()

    folded = registers.groupBy(*keys).agg(*[agg for j, (_, i, (rank, lo, hi), _) in enumerate(outputs) for agg in (
        F.count_if(present(i, rank)).alias(f"_filled_{j}"),
        F.sum(F.when(present(i, rank), F.pow(F.lit(2.0), -F.col(rank)))).alias(f"_inverse_{j}"),
        F.count_if(present(i, rank) & (F.col(lo) != F.col(hi))).alias(f"_shared_{j}"))])

    def estimate(j: int) -> Column:
        filled = F.col(f"_filled_{j}")
        empty = F.lit(m) - filled
        harmonic = F.coalesce(F.col(f"_inverse_{j}"), F.lit(0.0)) + empty
        raw = F.lit(alpha * m * m) / harmonic
        # Only used while empty registers remain; the floor keeps the division defined otherwise.
        linear = F.lit(m) * F.log(F.lit(m) / F.greatest(empty, F.lit(1.0)))
        return (F.when(filled == 0, F.lit(0.0))
                .when((empty > 0) & (linear <= F.lit(5 * m)), linear).otherwise(raw))

    folded = folded.select(*keys, *[c for j in range(len(outputs)) for c in (
        F.col(f"_filled_{j}"), F.col(f"_shared_{j}"), F.round(estimate(j)).alias(f"_estimate_{j}"))])
    recount_any = F.lit(False)
    for j in range(len(outputs)):
        recount_any = recount_any | ((F.col(f"_shared_{j}") > 0) & (F.col(f"_estimate_{j}") < threshold))
    recount_keys = folded.where(recount_any).select(*keys)
    exact = (df.join(recount_keys, on=keys, how="left_semi")
             .groupBy(*keys).agg(*[F.count_distinct(e).alias(f"_exact_{j}") for j, (*_, e) in enumerate(outputs)]))
    joined = folded.join(exact, on=keys, how="left")
    return joined.select(*keys, *[
        F.when(F.col(f"_shared_{j}") == 0, F.col(f"_filled_{j}"))
        .when(F.col(f"_estimate_{j}") < threshold, F.col(f"_exact_{j}"))
        .otherwise(F.col(f"_estimate_{j}")).cast("double").alias(n) for j, (n, *_) in enumerate(outputs)
    ])
