"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

Documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.75 or
more. Each set gets a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017): rounds of
hashing place every shingle in a bin until each bin is filled, which happens after about as many
placements as bins times their logarithm. Bands of the sketch are hashed; sets that share a band
are candidates. Every link is confirmed on the full sets.

No group is ever expanded into all its pairs. Equal sets are merged first. The members of a band
bucket are compared with its most connected member, which joins most of a group. What remains are
sets of one bucket in different components. Those outside the main component are compared with the
others block by block, spread over tasks, and only links that join components leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.llm.common import fresh_name
from probity.llm.shingles import mix, shingle_sets
from probity.operators.graph import connected_components
from probity.session import scratch_path

# A pair with similarity 0.75 shares no band with probability (1 - 0.75**6)**64, about 4 in a million.
BANDS, ROWS = 64, 6
BINS = BANDS * ROWS
# Ids of documents to compare are sent to every task up to this number; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
# Shingles per block when the sets of a large group are compared block by block.
BLOCK_SHINGLES = 200_000
_VALUE = np.uint64(2**45 - 1)
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty: per bin the first round that reached it and the least hash then."""
    bins = np.full(BINS, np.iinfo(np.uint64).max)
    done = 0
    while done < BINS and bins.max() == np.iinfo(np.uint64).max:
        rounds = min(BINS - done, max(1, int(BINS * (log(BINS) + 2) / len(shingles))))
        hashes = mix(shingles[None, :] ^ _SEEDS[done:done + rounds, None])
        placed = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        values = (np.arange(done, done + rounds, dtype=np.uint64)[:, None] << np.uint64(45)) | (hashes & _VALUE)
        np.minimum.at(bins, placed.ravel().astype(np.int64), values.ravel())
        done += rounds
    empty = np.flatnonzero(bins == np.iinfo(np.uint64).max)
    if len(empty):  # the last rounds have a bin each
        hashes = mix(shingles[None, :] ^ _SEEDS[BINS + empty, None]).min(axis=1)
        bins[empty] = (np.uint64(BINS) << np.uint64(45)) | (hashes & _VALUE)
    return bins


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    factors = mix(np.arange(ROWS, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    bands = (mix(sketches.reshape(-1, BANDS, ROWS)) * factors).sum(axis=2, dtype=np.uint64)
    return mix(bands + _SEEDS[:BANDS])


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        sets = list(shingle_sets(batch["text"]))
        filled = [s for s in sets if len(s)]
        keys = iter(_band_keys(np.stack([sketch(s) for s in filled])) if filled else [])
        sums = [[int(mix(s ^ _SEEDS[k]).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *[pa.array(x, pa.int64()) for x in sums],
             _lists([next(keys) if len(s) else s for s in sets])], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(list(shingle_sets(batch["text"])))], ["doc_id", "shingles"])


def _kept(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's result to the run's shared folder and read it from there."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("su"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("sv"))
    both = F.size(F.array_intersect("su", "sv")).cast("long")
    return (pairs.select("u", "v").join(left, "u").join(right, "v")
            .where(100 * both >= 75 * (F.size("su") + F.size("sv") - both)).select("u", "v"))


def _sizes_fit(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return (4 * F.col(a) >= 3 * F.col(b)) & (4 * F.col(b) >= 3 * F.col(a))


def _links_between(block: pa.Table) -> pa.Table:
    """For each asking set, one link into every other component that has a similar set in the block."""
    asks = block["asks"].to_numpy()
    ids, components = block["doc_id"].to_numpy(), block["component"].to_numpy()
    lists = block["shingles"].combine_chunks()
    codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    sizes = np.diff(lists.offsets.to_numpy())
    ends = np.cumsum(sizes)
    others = np.flatnonzero(~asks)
    held = np.repeat(~asks, sizes)
    starts = np.cumsum(sizes[others]) - sizes[others]
    elsewhere = codes[held]
    found, present = [], np.zeros(codes.max(initial=0) + 1, np.int64)
    for k in np.flatnonzero(asks) if len(others) else []:
        own = codes[ends[k] - sizes[k]:ends[k]]
        present[own] = 1
        both = np.add.reduceat(present[elsewhere], starts)
        present[own] = 0
        near = (100 * both >= 75 * (sizes[k] + sizes[others] - both)) & (components[others] != components[k])
        first = np.unique(components[others[near]], return_index=True)[1]
        found += [(ids[k], ids[others[near][i]]) for i in first]
    return pa.table({"u": pa.array([u for u, _ in found], block["doc_id"].type),
                     "v": pa.array([v for _, v in found], block["doc_id"].type)})


def _links_left(members: DataFrame, linked: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links between sets of one bucket that are in different components so far."""
    found = linked.select(F.col("node").alias("doc_id"), "component")
    members = members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = _kept(members, folder, "members_by_component")
    mixed = _kept(members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.max(F.struct("links", "component"))["component"].alias("main"))
                  .where("low < high").select("band", "main"), folder, "mixed_buckets")
    members = members.join(mixed, "band", "left_semi")
    members = members.join(mixed, "band")
    placed = _kept(members.select("main", "doc_id", "component", "n_shingles").distinct(), folder, "groups_left")
    blocks = _kept(placed.groupBy("main").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")),
                   folder, "blocks")
    placed = placed.join(blocks, "main").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (placed.where("component <> main").select("main", F.col("own").alias("a"), every.alias("b"), "doc_id", "component",
                                                     F.lit(True).alias("asks"))
            .unionByName(placed.select("main", every.alias("a"), F.col("own").alias("b"), "doc_id", "component",
                                       F.lit(False).alias("asks"))))
    ids = placed.schema["doc_id"].dataType.simpleString()
    links = rows.join(sets, "doc_id").groupBy("main", "a", "b").applyInArrow(_links_between, f"u {ids}, v {ids}")
    return _kept(links, folder, "links_left")


def find(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept (doc_id = component_id).

    Words are compared with A-Z lowered. Texts that are null or without words have an empty set,
    link with nothing and are kept. Rows without doc_id are left out; repeated rows give equal
    rows; other columns are ignored; an empty table gives an empty result. Intermediate tables go
    to the shared folder, so a lost executor costs no earlier step.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "near-duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    signed = _kept(texts.mapInArrow(_signatures, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"),
                   folder, "signatures")
    one_set = ["n_shingles", "set_a", "set_b"]
    distinct = _kept(signed.where("n_shingles > 0").groupBy(*one_set).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select(*one_set, "first.*"), folder, "distinct_sets")

    banded = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = _kept(banded.groupBy("band").count().where("count > 1"), folder, "buckets")
    members = _kept(banded.join(buckets, "band"), folder, "members")
    links = members.groupBy("doc_id").agg(F.sum("count").alias("links"))
    members = _kept(members.drop("count").join(links, "doc_id"), folder, "members_ranked")
    centres = _kept(members.groupBy("band").agg(F.max(F.struct("links", "doc_id", "n_shingles")).alias("centre"))
                    .select("band", F.col("centre.doc_id").alias("v"), F.col("centre.n_shingles").alias("size")), folder, "centres")
    ids = members.select("doc_id").distinct()
    ids = F.broadcast(ids) if links.count() <= BROADCAST_IDS else ids
    sets = _kept(texts.join(ids, "doc_id", "left_semi").mapInArrow(_full_sets, f"doc_id {id_type}, shingles array<long>"),
                 folder, "sets")
    pairs = (members.join(centres, "band").where((F.col("doc_id") != F.col("v")) & _sizes_fit("n_shingles", "size"))
            .select(F.col("doc_id").alias("u"), "v").distinct())
    linked = _kept(connected_components(_confirmed(pairs, sets)), folder, "components")
    left = _links_left(members, linked, sets, folder)
    if left.limit(1).count():
        known = linked.select(F.col("node").alias("u"), F.col("component").alias("v"))
        linked = _kept(connected_components(known.unionByName(left)), folder, "components_joined")

    named = _kept(distinct.select(*one_set, F.col("doc_id").alias("node")).join(linked, "node", "left")
                  .select(*one_set, F.coalesce("component", "node").alias("component")), folder, "named_sets")
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", *one_set).join(named, one_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group (the smallest doc_id), with its columns as they were.

    Rows are told apart by doc_id and text, so different texts may share a doc_id. Rows without
    doc_id take part too, and stand behind the others of their group.
    """
    key = fresh_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").cast("string")))
    found = find(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))["key"]
    kept = (keyed.select("doc_id", key).join(found.dropDuplicates([key]), key)
            .groupBy("component_id").agg(first.alias(key)).select(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*[f"`{c}`" for c in docs.columns])
