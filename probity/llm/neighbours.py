"""Approximate nearest neighbours by largest inner product: inverted lists with an adaptive scan.

Vectors get one more component that gives all of them the same length, which turns the largest
inner product into the smallest distance, and are rotated at random, so any few components stand
for all. Each vector is filed in the list of its nearest centre. Queries scan their nearest lists
block of columns by block of columns: after each, a hypothesis test (Gao and Long, 2023) compares
the distance estimated so far with the k-th best and abandons the vectors that are surely farther.
What remains is scored exactly on the original vectors.

The lists lie one after another and are cut into blocks of equal size, whatever the sizes of the
lists. A query visits each block once for all of its lists there, and takes its k-th best distance
from list to list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probity.session import scratch_path

# Vectors the centres are fitted on; every vector is indexed.
SAMPLE = 20_000
# Lists grow with the square root of the table, within these bounds.
LISTS = 64, 1000
# Share of the nearest vectors that lie in the lists scanned, measured with so many queries from the sample.
RECALL, ASKED = 0.98, 500
# Vectors, and queries, that meet in one group.
BLOCK = 10_000
# Vectors, and queries, compared at a time.
STRIP = 1000
COLUMNS = 16
# Below this share of pairs left, the next columns are read pair by pair.
FEW = 0.05
# Strictness of the test: a nearer vector is abandoned with a probability of about exp(-(CAUTION ** 2) / 2) at most.
CAUTION = 2.1


class Index(NamedTuple):
    """What tasks need to file a vector: its size is bounded by lists x dimensions."""

    length: float
    rotation: np.ndarray
    centres: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, rest)) @ self.rotation

    def ask(self, queries: np.ndarray) -> np.ndarray:
        unit = queries * (self.length / np.linalg.norm(queries, axis=1))[:, None]
        return np.column_stack((unit, np.zeros(len(unit)))) @ self.rotation


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (b**2).sum(axis=1) - 2 * (a @ b.T)


def fit(sample: np.ndarray, length: float, lists: int, rounds: int = 8, seed: int = 1) -> Index:
    """Random rotation and centres (k-means) from a sample of vectors."""
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    placed = Index(length, rotation, rotation).place(sample)
    centres = placed[draw.permutation(len(placed))[:lists]]
    for _ in range(rounds):
        nearest = _distances(placed, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in placed.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return Index(length, rotation, centres)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """Each vector with its list and a random place in it, from 0 to 1."""
    draw = np.random.default_rng()
    for batch in batches:
        if batch.num_rows:
            own = _distances(index.place(_matrix(batch["embedding"])), index.centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], batch["asks"], pa.array(own, pa.int32()),
                                              pa.array(draw.random(len(own)))], ["vec_id", "embedding", "asks", "list", "place"])


class Lists(NamedTuple):
    """Rows and distinct vectors of each list, and where each starts when all lie one after another."""

    rows: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray


def _probe(batches: Iterator[pa.RecordBatch], index: Index, lists: Lists, probes: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each query with the distance of the farthest centre whose list it scans, and the blocks that hold these lists.

    It scans its nearest lists, and more where they hold fewer than k other vectors.
    """
    first, last = lists.starts // BLOCK, (lists.starts + lists.rows - 1) // BLOCK
    for batch in batches:
        if batch.num_rows:
            away = _distances(index.ask(_matrix(batch["embedding"])), index.centres)
            order = np.argsort(away, axis=1)
            needed = (np.cumsum(lists.vectors[order], axis=1) <= k).sum(axis=1) + 1
            ends = np.minimum(np.maximum(probes, needed), len(index.centres)) - 1
            reach = np.take_along_axis(away, order[np.arange(len(order)), ends][:, None], axis=1)[:, 0]
            blocks = []
            for scanned in (away <= reach[:, None]) & (lists.rows > 0):
                spans = zip(first[scanned].tolist(), last[scanned].tolist(), strict=True)
                blocks.append(sorted({block for start, end in spans for block in range(start, end + 1)}))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(reach), pa.array(blocks, pa.list_(pa.int64()))],
                                             ["vec_id", "embedding", "reach", "blocks"])


def probes_for(index: Index, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many lists queries have to scan to meet this share of their k nearest vectors, measured in the sample.

    Among all vectors the k nearest are nearer than in a sample, so they need no more lists.
    """
    asks = sample[:ASKED]
    scores = asks @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    own = _distances(index.place(sample), index.centres).argmin(axis=1)
    ranks = np.argsort(np.argsort(_distances(index.ask(asks), index.centres), axis=1), axis=1)
    places = np.take_along_axis(ranks, own[nearest], axis=1)
    return int(np.quantile(places, recall, method="higher")) + 1 if places.size else 1


def _scan(queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, rounding: float) -> np.ndarray:
    """Squared distances between queries and vectors, infinite where partial ones show that they exceed the query's bound."""
    width = vectors.shape[1]
    sums, left = np.zeros((len(queries), len(vectors))), np.ones((len(queries), len(vectors)), bool)
    for start in range(0, width, COLUMNS):
        seen = min(start + COLUMNS, width)
        a, b = queries[:, start:seen], vectors[:, start:seen]
        slack = 1 + CAUTION / np.sqrt(seen) if seen < width else 1 + 1e-9
        limits = (bounds * slack**2 + rounding) * (seen / width)
        if np.count_nonzero(left) > FEW * left.size:
            sums += _distances(a, b)
            sums += (a**2).sum(axis=1)[:, None]
            left &= sums <= limits[:, None]
        else:
            i, j = np.nonzero(left)
            sums[i, j] += ((a[i] - b[j]) ** 2).sum(axis=1)
            left[i, j] = sums[i, j] <= limits[i]
    return np.where(left, sums, np.inf)


def _nearest(block: pa.Table, index: Index, k: int) -> pa.Table:
    """The k nearest vectors of a block for each of its queries, among the lists that the query scans."""
    reach = block["reach"].to_numpy()
    ids, originals, lists = block["vec_id"].to_numpy(), _matrix(block["embedding"]), block["list"].to_numpy()
    # Stored vectors list by list, each once.
    stored, queries = np.flatnonzero(lists >= 0), np.flatnonzero(lists < 0)
    digest = (originals[stored] * np.arange(1, originals.shape[1] + 1)).sum(axis=1)
    order = np.lexsort((digest, ids[stored], lists[stored]))
    stored, digest = stored[order], digest[order]
    fresh = np.ones(len(stored), bool)
    fresh[1:] = (ids[stored][1:] != ids[stored][:-1]) | (digest[1:] != digest[:-1])
    stored = stored[fresh]
    placed, rounding = index.place(originals[stored]), 1e-12 * index.length**2
    held, starts = np.unique(lists[stored], return_index=True)
    strips = [(place, start, min(start + STRIP, end)) for place, (first, end) in enumerate(zip(starts, [*starts[1:], len(stored)], strict=True))
              for start in range(first, end, STRIP)]
    out: list[tuple[np.ndarray, ...]] = []
    for rows in (queries[start:start + STRIP] for start in range(0, len(queries), STRIP)):
        asked = index.ask(originals[rows])
        scans = _distances(asked, index.centres[held]) <= reach[rows][:, None] + rounding
        best, hits = np.full((len(rows), k), np.inf), []
        for place, start, end in strips:
            asking = np.flatnonzero(scans[:, place])
            found = _scan(asked[asking], placed[start:end], best[asking, -1], rounding)
            found[ids[rows[asking]][:, None] == ids[stored[start:end]]] = np.inf
            best[asking] = np.partition(np.concatenate((best[asking], found), axis=1), k - 1, axis=1)[:, :k]
            i, j = np.nonzero((found < np.inf) & (found <= best[asking, -1][:, None] + rounding))
            hits.append((asking[i], start + j, found[i, j]))
        if hits:
            i, j, far = (np.concatenate(parts) for parts in zip(*hits, strict=True))
            near = far <= best[i, -1] + rounding
            i, j = rows[i[near]], stored[j[near]]
            scores = (originals[i] * originals[j]).sum(axis=1)
            order = np.lexsort((ids[j], -scores, i))
            i, j, scores = i[order], j[order], scores[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            out.append((ids[i[top]], ids[j[top]], scores[top]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def search(vectors: DataFrame, queries: str, k: int = 20, lists: int | None = None,
           probes: int | None = None) -> DataFrame:
    """The k nearest other vectors of each row that meets the SQL condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the original vectors in
    double precision; ties go to the smaller vec_id. Without ``lists`` their number follows the
    table's size, and without ``probes`` the number scanned is measured on the sample. Vectors that are null, zero or hold null or
    non-finite components take no part, nor those whose length differs from most, nor rows without
    vec_id; of repeated rows one counts; other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "neighbours")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             F.expr(queries).alias("asks"))
              .where(F.col("vec_id").isNotNull() & F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("length"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], empty)
    usable = usable.where(F.size("embedding") == common["size"])
    sample = usable.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["embedding"]
    sample = _matrix(sample)
    index = fit(sample, common["length"], lists or int(np.clip(common["n"] ** 0.5, *LISTS)))
    probes = probes or probes_for(index, sample, k)
    usable.mapInArrow(partial(_file, index=index), "vec_id long, embedding array<double>, asks boolean, list int, place double"
                      ).write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")
    rows, distinct = np.zeros((2, len(index.centres)), np.int64)
    for place, *counts in filed.groupBy("list").agg(F.count("*"), F.count_distinct("vec_id")).collect():  # at most one row per list
        rows[place], distinct[place] = counts
    held = Lists(rows, distinct, np.cumsum(rows) - rows)
    filed.where("asks").mapInArrow(partial(_probe, index=index, lists=held, probes=probes, k=k),
                                   "vec_id long, embedding array<double>, reach double, blocks array<long>").write.parquet(f"{folder}/queries")
    asking = spark.read.parquet(f"{folder}/queries").withColumn("block", F.explode("blocks"))
    spans = spark.createDataFrame(list(zip(range(len(rows)), held.starts.tolist(), rows.tolist(), strict=True)), "list int, start long, rows long")
    stored = filed.join(F.broadcast(spans), "list").withColumn("block", F.floor((F.col("start") + F.floor(F.col("place") * F.col("rows"))) / BLOCK))
    # A block that many queries visit is repeated for each part of them.
    parts = asking.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    stored = (stored.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("block", "part", "vec_id", "embedding", "list", F.lit(None).cast("double").alias("reach")))
    asking = (asking.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
              .select("block", "part", "vec_id", "embedding", F.lit(-1).alias("list"), "reach"))
    found = (stored.unionByName(asking).groupBy("block", "part")
             .applyInArrow(lambda block: _nearest(block, index, k), "query_id long, vec_id long, score double")).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
