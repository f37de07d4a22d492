"""Trie of the openings that conversations share, with count-min screening of prefix digests.

Each conversation is a path of prefixes from the empty one to the whole. Most prefixes occur once.
A count-min sketch over the digests of all prefixes never estimates too low, so an estimate of one
proves a singleton: it and all that follows it belong to one conversation, and their nodes are
written where they are. Only prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk over the levels. A node belongs to its smallest conversation, which
then owns every later node of its path. So a subtree's words that need not be read again are, for
each conversation in it, the words before the part that it owns; and its leaves are the
conversations in it that own one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probity.llm.common import words_of
from probity.session import scratch_path

# Counters per sketch row: twice the number of prefixes, up to this bound. What the tasks receive is
# a bit for each counter, 64 MB at most; beyond it more prefixes are shuffled, with the same result.
ROWS, MOST_COUNTERS = 4, 2**27
# Ids joined into one piece of text before the pieces of a node meet.
IDS_PER_PIECE = 50_000


def _counters(a: np.ndarray, b: np.ndarray, width: int) -> list[np.ndarray]:
    """The counter of each prefix in every row of the sketch."""
    halves = [x.astype(np.int64).view(np.uint64) >> np.uint64(shift) for x in (a, b) for shift in (0, 32)]
    return [(half & np.uint64(width - 1)).astype(np.int64) for half in halves]


def _counted(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each batch's counters, once or, if met again, twice: more makes no difference."""
    size = width // parts
    for batch in batches:
        for row, found in enumerate(_counters(batch["a"].to_numpy(), batch["b"].to_numpy(), width)):
            cells, counts = np.unique(found, return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))
            bounds = np.searchsorted(cells, np.arange(parts + 1) * size)
            filled = np.flatnonzero(np.diff(bounds))
            offsets = np.append(bounds[filled], len(cells)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row * parts + filled, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(cells % size, pa.int32()))],
                ["part", "cells"])


def _repeated(part: pa.Table) -> pa.Table:
    """A bit for each counter of a part: whether it stands above one."""
    counts = np.bincount(np.concatenate([c.flatten().to_numpy() for c in part["cells"].chunks]))
    return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})


def _screened(prefixes: DataFrame) -> DataFrame:
    """The prefixes with ``shared`` and ``follows_shared``: whether each one, and the one before it, may occur again."""
    spark = prefixes.sparkSession
    width = min(MOST_COUNTERS, max(2**10, 1 << (2 * prefixes.count()).bit_length()))
    parts = max(16, width >> 20)
    marks = (prefixes.where("depth > 0").select("a", "b")
             .mapInArrow(partial(_counted, width=width, parts=parts), "part int, cells array<int>")
             .groupBy("part").applyInArrow(_repeated, "part int, bits binary").collect())
    above = np.zeros((ROWS * parts, width // parts // 8), np.uint8)
    for part, bits in marks:
        above[part, :len(bits)] = np.frombuffer(bits, np.uint8)
    sketch = spark.sparkContext.broadcast(above.reshape(ROWS, -1))

    @F.pandas_udf("boolean")
    def above_one(a: pd.Series, b: pd.Series) -> pd.Series:
        known = np.ones(len(a), bool)
        for row, cells in zip(sketch.value, _counters(a.to_numpy(), b.to_numpy(), width), strict=True):
            known &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(known)

    return (prefixes.withColumn("shared", above_one("a", "b")).withColumn("follows_shared", above_one("parent_a", "parent_b"))
            .withColumn("shared", F.col("shared") | (F.col("depth") == 0))
            .withColumn("follows_shared", F.col("follows_shared") | (F.col("depth") <= 1)))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and depth: digest (a, b) of the prefix, its parent's, and words in and before its last turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"), F.size(words_of(text)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "start", "x", "y")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # The digest of a prefix joins those of its turns, each mixed with its place, so that it can be taken apart again.
    steps = (turns.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("x").over(order).isNull())
             .withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("y", "depth"))
             .withColumn("a", F.bit_xor("x").over(upto)).withColumn("b", F.bit_xor("y").over(upto))
             .withColumn("before", F.sum("words").over(upto) - F.col("words"))
             .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                     F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "words", "before", "last"))
    ids = turns.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(True).alias("last")))
    zero = F.lit(0).cast("long")
    roots = ids.groupBy("conv_id").agg(F.min("last").alias("last")).select(
        "conv_id", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("a", "b", "parent_a", "parent_b", "words", "before")], "last")
    return roots.unionByName(steps)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node as comma-joined pieces."""
    for batch in batches:
        a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        new = np.flatnonzero((np.diff(a, prepend=a[:1]) != 0) | (np.diff(b, prepend=b[:1]) != 0))
        firsts = np.unique(np.concatenate((new, np.arange(0, len(a), IDS_PER_PIECE))))
        texts = [",".join(map(str, piece.tolist())) for piece in np.split(ids, firsts[1:])] if len(a) else []
        yield pa.RecordBatch.from_arrays([pa.array(x[firsts]) for x in (a, b, ids)] + [pa.array(texts, pa.string())],
                                         ["a", "b", "first", "piece"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order and are forgotten at once."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, piece in zip(*(batch[c].to_pylist() for c in ("a", "b", "piece")), strict=True):
            if (a, b) == node:
                state.update(b"," + piece.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a, b), hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_pydict({"a": pa.array([d[0] for d in done], pa.int64()), "b": pa.array([d[1] for d in done], pa.int64()),
                                          "ends": pa.array([d[2] for d in done], pa.string())})
    if node:
        yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends": [state.hexdigest()]})


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text; ``conversations`` may name further
    conv_ids, which have no turns and end at the root. Returns conv_id (smallest conversation that
    starts so), depth (turns), parent_conv_id (the parent's conv_id), n_convs (conversations that
    start so), n_children, n_leaves (childless nodes below or here), saved_tokens (words that the
    conversations below or here need not store again) and ends_sha256 (of the comma-joined
    ascending conv_ids that end here).

    Turns count in the order of turn, null first; equal ones by role and text. Repeated rows are
    turns of their own; null role or text is empty; rows without conv_id are left out; other
    columns are ignored; an empty table gives no row. A conversation's turns are sorted by one
    task, which can spill them; nothing holds a whole conversation or node in memory.
    """
    spark, folder = turns.sparkSession, scratch_path(turns.sparkSession, "prefix-trie")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    prefixes = written(_screened(written(_prefixes(turns, conversations), "prefixes")), "screened")
    tails, met = prefixes.where("NOT follows_shared"), prefixes.where("follows_shared")

    nodes = written(met.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"), F.max("before").alias("before"), F.count_if("last").alias("n_ends"),
        F.min(F.when(F.col("last"), F.col("conv_id"))).alias("end"),
        # A singleton's next node, if any, is among the tails.
        F.max((~F.col("shared") & ~F.col("last")).cast("long")).alias("n_tails")), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                .agg(F.count(F.lit(1)).alias("n_inner")))
    nodes = written(nodes.join(children, ["a", "b"], "left").withColumn("n_inner", F.coalesce("n_inner", F.lit(0))), "nodes_with_children")

    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before"))["before"].alias("own_from"),
                                         F.max((F.col("n_inner") == 0).cast("long")).alias("leaf"))
    paths = (met.groupBy("conv_id").agg(F.max(F.col("before") + F.col("words")).alias("all_words")).join(owned, "conv_id", "left")
             .select("conv_id", F.coalesce("own_from", "all_words").alias("own_from"), F.coalesce("leaf", F.lit(0)).alias("leaf")))
    sums = met.join(paths, "conv_id").groupBy("a", "b").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("own_from") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = (met.where("last").select("a", "b", "conv_id").join(nodes.where("n_ends > 1").select("a", "b"), ["a", "b"], "left_semi")
            .withColumn("conv_id", F.col("conv_id").cast("long")))
    ends = (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_joined_ids, "a long, b long, first long, piece string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hashed_ids, "a long, b long, ends string"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))

    one_end = F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256)
    # A prefix whose parent is a proven singleton can still be here, by a wrong estimate of its own.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    inner = (nodes.join(sums, ["a", "b"]).join(ends, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"),
        "n_convs", (F.col("n_inner") + F.col("n_tails")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends", one_end).alias("ends_sha256")))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    return inner.unionByName(tails.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(F.lit("")), 256).alias("ends_sha256")))
