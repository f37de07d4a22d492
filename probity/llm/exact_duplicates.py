"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Only texts that may have a copy are worth moving. Every task sorts the short fingerprints of its
documents and sends each range of them, Golomb-coded, to the range's owner. The owner answers with
a bitmap: which of these fingerprints did others send as well? Documents marked there, or repeated
within their own task, are suspects. Their texts, and no others, are then grouped byte by byte.

A fingerprint goes out once a task however often it occurs, so copies of one text, however many,
never pile up at an owner, and their grouping is combined in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probity.session import scratch_path

# Bits of a fingerprint: of a trillion texts, one in 280 is suspected without having a copy.
PRINT_BITS = 48
# Fingerprints that one owner compares at a time.
PRINTS_PER_OWNER = 4_000_000
# Documents whose fingerprints are sorted and sent together.
DOCS_PER_SENDER = 2_000_000
# Ids of suspects are sent to every task up to this number; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Rising distinct numbers as gaps: quotients in unary, then remainders of a fixed width fitting the mean gap."""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    width = max(0, int(np.log2(max(1.0, gaps.mean() * log(2)))))
    unary = np.zeros(int((gaps >> width).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> width) + 1) - 1] = 1
    rest = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    head = np.array([len(gaps), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The numbers that were encoded."""
    count, width, size = np.frombuffer(code, "<i8", 3)
    bits = np.frombuffer(code, np.uint8, offset=24)
    quotients = np.diff(np.flatnonzero(np.unpackbits(bits[:(size + 7) // 8], count=size)), prepend=-1) - 1
    rest = np.unpackbits(bits[(size + 7) // 8:], count=count * width).reshape(count, width).astype(np.int64)
    return np.cumsum((quotients << width) + rest @ (1 << np.arange(width)) + 1) - 1


def _fingerprints(digests: pa.Array, bits: int) -> np.ndarray:
    """The first bits of each digest as a number."""
    flat = np.frombuffer(b"".join(digests.to_pylist()), ">u8").reshape(len(digests), -1)[:, 0]
    return (flat >> np.uint64(64 - bits)).astype(np.int64)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting)


def _messages(batches: Iterator[pa.RecordBatch], owners: int, bits: int) -> Iterator[pa.RecordBatch]:
    """A row for each owner: the coded fingerprints, and the documents in their order."""
    task = TaskContext.get().partitionId()
    for part, table in enumerate(_gathered(batches, DOCS_PER_SENDER)):
        table = table.combine_chunks()
        prints = _fingerprints(table["text_sha256"], bits)
        order = np.argsort(prints, kind="stable")
        table, prints = table.take(order), prints[order]
        bounds = np.searchsorted(prints, [(k << bits) // owners for k in range(owners + 1)])
        for owner in np.flatnonzero(np.diff(bounds)):
            first, last = bounds[owner], bounds[owner + 1]
            own = table.slice(first, last - first)
            lists = [pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), own[c].combine_chunks())
                     for c in ("doc_id", "text_sha256")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{part}"]), pa.array([owner], pa.int32()),
                 pa.array([golomb_encode(np.unique(prints[first:last]))], pa.binary()), *lists],
                ["sender", "owner", "code", "doc_ids", "digests"])


def _answers(messages: pa.Table) -> pa.Table:
    """For every message to one owner, a bitmap of the fingerprints that another message holds as well."""
    sent = [golomb_decode(code) for code in messages["code"].to_pylist()]
    _, places, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(counts[places] > 1, np.cumsum([len(s) for s in sent])[:-1])
    return pa.table({"sender": messages["sender"], "owner": messages["owner"],
                     "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The documents whose fingerprint is marked in the answer or repeated in the message."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids, digests = batch["doc_ids"][k].values, batch["digests"][k].values
            _, places, counts = np.unique(_fingerprints(digests, bits), return_inverse=True, return_counts=True)
            shared = np.unpackbits(np.frombuffer(batch["shared"][k].as_py(), np.uint8), count=len(counts)).astype(bool)
            marked = pa.array((shared | (counts > 1))[places])
            yield pa.RecordBatch.from_arrays([ids.filter(marked)], ["doc_id"])


def find(docs: DataFrame, bits: int = PRINT_BITS) -> DataFrame:
    """doc_id, keep_id (largest doc_id with the same text), group_size, kept (doc_id = keep_id), text_sha256.

    One row per document. Texts are equal if all their bytes are; null counts as empty, so empty
    texts are copies of each other. Rows without doc_id are kept only where no copy has one.
    Repeated rows count as copies and are marked alike. Other columns are ignored; an empty table
    gives an empty result. Fewer ``bits`` only mean more suspects. Intermediate tables go to the
    shared folder, so a lost executor costs no earlier step.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "exact-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digests = written(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_sha256")), "digests")
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(digests.count() / PRINTS_PER_OWNER))
    messages = written(digests.mapInArrow(
        partial(_messages, owners=owners, bits=bits),
        f"sender string, owner int, code binary, doc_ids array<{id_type}>, digests array<binary>"), "messages")
    answers = messages.select("sender", "owner", "code").groupBy("owner").applyInArrow(
        _answers, "sender string, owner int, shared binary")
    suspects = written(messages.drop("code").join(answers, ["sender", "owner"]).mapInArrow(
        partial(_suspects, bits=bits), f"doc_id {id_type}").distinct(), "suspects")

    ids = suspects.select(F.col("doc_id").alias("suspect"))
    ids = F.broadcast(ids) if suspects.count() <= BROADCAST_IDS else ids
    groups = (texts.join(ids, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
              .groupBy(F.unhex(F.sha2("text", 256)).alias("text_sha256"), "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    # Rows find their group by its digest, which therefore has to stand for one text only.
    only = F.when(F.count(F.lit(1)) == 1, F.max("group_size")).otherwise(F.raise_error(F.lit("different texts with one SHA-256")))
    groups = groups.groupBy("text_sha256").agg(F.max("keep_id").alias("keep_id"), only.cast("long").alias("group_size"))
    return (digests.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("text_sha256")).alias("text_sha256")))
