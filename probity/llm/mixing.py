"""Mixing sources to target weights by budgets that flow down a domain, language, source tree.

A budget of tokens is split among domains by weight, each domain's among its languages, and each
language's among its sources. What a node cannot supply goes to its siblings first; only what all
of them cannot supply is left to the level above. Every source then contributes whole passes over
its documents (epochs) and the first documents of one more pass, in an order drawn from the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probity.llm.common import fresh_name, words_of
from probity.session import scratch_path

LEVELS = ("domain", "lang", "source")
# Plans with up to this many sources are sent to every task; larger ones are joined by shuffle.
BROADCAST_LEAVES = 20_000
# Documents that one task may order at a time to find where a source's last pass ends.
ORDERED_AT_ONCE = 50_000


def _lookup(values: dict[str, object], key: Column, default: object) -> Column:
    if not values:
        return F.lit(default)
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.coalesce(F.element_at(F.create_map(*pairs), key), F.lit(default))


def _leaf(domains: dict[str, str]) -> list[Column]:
    """The tree position of a document; null languages and sources form their own branch."""
    source = F.coalesce(F.col("source").cast("string"), F.lit("unknown"))
    return [_lookup(domains, source, "other").alias("domain"),
            F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("lang"), source.alias("source")]


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def share_out(nodes: DataFrame, parents: list[str], budget: Column, capacity: str, weight: str, name: str) -> DataFrame:
    """Split ``budget`` among sibling nodes by weight, none above its capacity, as column ``name``.

    Siblings are visited from the one that fills first (smallest capacity for its weight). A node
    is full if its capacity is below its share of what the full ones before it have left.
    """
    room = F.when(F.col(weight) > 0, F.col(capacity)).otherwise(0.0)
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(room / F.greatest(F.col(weight), F.lit(1e-12)), *LEVELS[:len(parents) + 1])
    before = F.coalesce(F.sum(room).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum(weight).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(weights_left > 0, (budget - before) / weights_left).otherwise(0.0)
    full = room <= level * F.col(weight)
    nodes = nodes.withColumn("_level", level).withColumn("_full", full)
    open_level = F.first(F.when(~F.col("_full"), F.col("_level")), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return nodes.withColumn(name, F.when(F.col("_full"), room).otherwise(
        F.col(weight) * open_level)).drop("_level", "_full")


def budgets(leaves: DataFrame, weights: dict[str, float], share: float, max_epochs: int) -> DataFrame:
    """Token budget of each leaf (domain, lang, source, tokens), for ``share`` of all tokens in total.

    ``weights`` maps tree paths such as ``web``, ``web/en`` or ``web/en/news`` to weights among
    siblings; nodes without an entry weigh 1. No leaf gets more than ``max_epochs`` of its tokens,
    and none below a node of weight 0 gets any, so that node's budget goes to its siblings.
    """
    used = F.lit(True)
    for depth in range(1, len(LEVELS) + 1):
        used &= _lookup(weights, F.concat_ws("/", *LEVELS[:depth]), 1.0) > 0
    nodes = leaves.withColumn("capacity", F.when(used, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    total = nodes.agg(F.sum("tokens").alias("all_tokens"))
    parents: list[str] = []
    tree = None
    for depth, level in enumerate(LEVELS, 1):
        keys = list(LEVELS[:depth])
        here = nodes.groupBy(*keys).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        here = here.withColumn("weight", _lookup(weights, F.concat_ws("/", *keys), 1.0))
        if tree is None:
            over_all = Window.partitionBy(F.lit(0))
            here = here.withColumn("budget_above", F.sum("tokens").over(over_all) * share)
        else:
            here = here.join(tree.select(*parents, F.col("budget").alias("budget_above")), parents)
        tree = share_out(here, parents, F.col("budget_above"), "capacity", "weight", "budget")
        parents = keys
    return tree.select(*LEVELS, "tokens", "budget")


def _plan(sized: DataFrame, weights: dict[str, float], share: float, max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: whole epochs and the end (order value and doc_id) of the documents of one more."""
    leaves = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))
    leaves = leaves.checkpoint()
    planned = budgets(leaves, weights, share, max_epochs).join(leaves.select(*LEVELS, "n_docs"), list(LEVELS))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    planned = (planned.withColumn("whole", whole.cast("int"))
               .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
               .withColumn("slices", F.ceil(F.col("n_docs") / ORDERED_AT_ONCE)).checkpoint())
    # The order values are uniform, so equal ranges of them hold about equally many documents.
    order = _order(seed, F.col("whole"))
    ranked = _with_plan(sized, planned).select(*LEVELS, "doc_id", "n_tokens", "rest", "whole", order.alias("at"), F.floor(
        (order.cast("double") / 2.0 ** 64 + 0.5) * F.col("slices")).alias("slice"))
    per_slice = ranked.groupBy(*LEVELS, "slice", "rest").agg(F.sum("n_tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice"))
    last = (per_slice.withColumn("before", running - F.col("tokens"))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
            .select(*LEVELS, "slice", "before").checkpoint())
    inside = ranked.join(_small(last), [*LEVELS, "slice"])
    upto = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS, "slice").orderBy("at", "doc_id"))
    first_out = (inside.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
                 .groupBy(*LEVELS).agg(F.min(F.struct("at", "doc_id")).alias("end")))
    return planned.select(*LEVELS, "whole").join(first_out, list(LEVELS), "left").checkpoint()


def _small(leaves: DataFrame) -> DataFrame:
    """Send a table of leaves to every task if its counted rows allow it."""
    return F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return docs.join(_small(plan), list(LEVELS))


def _copies(seed: int) -> Column:
    """The epochs in which a document takes part: every whole one, and the last up to its end."""
    inside = F.col("end").isNull() | (F.struct(_order(seed, F.col("whole")).alias("at"), "doc_id") < F.col("end"))
    count = F.col("whole") + F.when(F.col("end").isNotNull() & inside, 1).otherwise(0)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def sized_documents(docs: DataFrame, domains: dict[str, str]) -> DataFrame:
    """doc_id, tree position and number of words of each document, written once to the shared folder."""
    path = scratch_path(docs.sparkSession, "mixing")
    tokens = F.size(words_of(F.col("text"))).cast("long").alias("n_tokens")
    docs.select("doc_id", *_leaf(domains), tokens).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sample(docs: DataFrame, weights: dict[str, float], domains: dict[str, str], share: float = 1.0,
           max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """The mixture: doc_id, domain, lang, source, n_tokens and epoch, one row per chosen copy.

    Tokens are words. A source's last, partial epoch ends before the document that would exceed
    its budget. Texts without words cost nothing and fill no budget; they take part in whole
    epochs and up to the end of the last. Rows repeated in the input count each. An empty table
    gives an empty result.
    """
    sized = sized_documents(docs, domains)
    plan = _plan(sized, weights, share, max_epochs, seed)
    return (_with_plan(sized, plan).select("doc_id", *LEVELS, "n_tokens", F.explode(_copies(seed)).alias("epoch")))


def mixed_documents(docs: DataFrame, weights: dict[str, float], domains: dict[str, str], share: float = 1.0,
                    max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """The documents of the mixture with their columns as they were, once per chosen copy.

    Null and empty texts, repeated rows and empty tables count as in :func:`sample`.
    """
    plan = _plan(sized_documents(docs, domains), weights, share, max_epochs, seed)
    row = fresh_name(docs, "_row")
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), "doc_id", *_leaf(domains))
    copies = _with_plan(placed, plan).select(row, F.explode(_copies(seed)))
    return copies.select(*[F.col(row)[c].alias(c) for c in docs.columns])
