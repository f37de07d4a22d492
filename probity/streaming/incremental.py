"""Incremental versions of three loads, on Structured Streaming.

Each stream reads landed Parquet files from a folder (optionally only names matching a glob); the
file source's checkpoint records which files a
micro-batch took, so a rerun skips finished files. Every micro-batch writes its output to a
folder named by its batch id, replacing that folder: when a batch is replayed after a failure
(Spark replays the last uncommitted batch with the same id and the same files) it rewrites the
same folder, so nothing is lost or counted twice. The final answer reads the folders back and
combines the partial results -- exact distinct counts included, because each batch stores the
distinct keys it saw, not counts.

Batches are limited by bytes, not files, so a thousand small files take a few batches. Once many
batches are stored, a finished run merges their partial tables into one (``ate=<last batch>``),
which later reads use instead of the merged ones. The merged folders stay; they are no longer read
and may be deleted by the storage's retention rules.

No watermark is used: late records (registered long after their start date) must still count,
so state is kept as compact per-batch partial tables rather than dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probity import codes
from probity.codes import DEFAULT_AS_OF
from probity.plans import bidding, feeds, penalties

BATCH_COLUMN, MERGED_COLUMN = "lote", "ate"
# Bytes of files in a micro-batch, and stored batches after which a finished run merges them.
BATCH_BYTES = 10 * 2**30
MERGE_AFTER = 50


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _numbered(spark: SparkSession, root: str, column: str) -> list[int]:
    """Numbers of the complete folders ``column=<number>`` under ``root``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{column}=*/_SUCCESS")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All that the batches under ``root`` stored (nothing when no batch has run)."""
    merged = _numbered(spark, root, MERGED_COLUMN)[-1:]
    later = [k for k in _numbered(spark, root, BATCH_COLUMN) if not merged or k > merged[0]]
    folders = [f"{root.rstrip('/')}/{MERGED_COLUMN}={k}" for k in merged] + [_batch_folder(root, k) for k in later]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _merge_batches(spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the batches so far as one, if there are many. Only for a run that ended: its batches are not replayed."""
    done = _numbered(spark, root, BATCH_COLUMN)
    merged = _numbered(spark, root, MERGED_COLUMN)[-1:]
    if len([k for k in done if not merged or k > merged[0]]) > MERGE_AFTER:
        merge(_read_batches(spark, root, schema)).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{MERGED_COLUMN}={done[-1]}")


def _stream(spark: SparkSession, source: str, schema: StructType, batch_bytes: int,
            name_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, until_done: bool = True, max_batches: int | None = None) -> bool:
    """Drive ``handler(batch_df, batch_id)`` over the stream until the available files are done; says whether they are.

    ``max_batches`` stops the query after that many batches in this run (a controlled stop,
    as after a failure); a later call with the same checkpoint resumes where it stopped.
    """
    seen = {"n": 0}

    def guarded(df, batch_id):
        if max_batches is not None and seen["n"] >= max_batches:
            raise _Stop()
        handler(df, batch_id)
        seen["n"] += 1

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    try:
        query.awaitTermination()
        return True
    except Exception as err:
        if "_Stop" not in str(err) and not isinstance(err, _Stop):
            raise
        return False
    finally:
        if query.isActive:
            query.stop()


class _Stop(RuntimeError):
    """Raised inside a batch to stop a run early (used to exercise restarts)."""


# ---------------------------------------------------------------- file ingest


def ingest_new_files(spark: SparkSession, landing: str, schema: StructType,
                     outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]], checkpoint: str,
                     batch_bytes: int = BATCH_BYTES, max_batches: int | None = None,
                     name_glob: str | None = None) -> None:
    """Apply transforms to landed files as they arrive, each file exactly once.

    ``outputs`` maps a name to ``(folder, transform)``: every micro-batch of new files is read
    once (persisted), and each transform's result is written to ``folder/lote=<batch id>``. A
    rerun skips the files the checkpoint records as done; a replayed batch rewrites its own
    folders, so nothing is appended twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for folder, transform in outputs.values():
                transform(batch).write.mode("overwrite").parquet(_batch_folder(folder, batch_id))
        finally:
            batch.unpersist()

    _run(_stream(spark, landing, schema, batch_bytes, name_glob), handle, checkpoint, max_batches=max_batches)


def ingest_registry_files(spark: SparkSession, landing: str, target: str, rejects: str, checkpoint: str,
                          line_schema: StructType, batch_bytes: int = BATCH_BYTES,
                          max_batches: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Parse company records from landed registry files as they arrive; returns the target so far.

    ``landing`` holds Parquet files of ``(arquivo, num_linha, linha)``. Accepted company rows go
    to ``target`` and refused lines to ``rejects`` (with file, line number and reason).
    """
    ingest_new_files(spark, landing, line_schema,
                     {"empresas": (target, feeds.registry_companies), "rejeitadas": (rejects, feeds.registry_rejects)},
                     checkpoint, batch_bytes, max_batches, name_glob)
    schema = feeds.registry_companies(spark.createDataFrame([], line_schema)).schema
    return _read_batches(spark, target, schema)


# ---------------------------------------------------------------- purchase summary

_PAIR_SCHEMA = "id_fornecedor string, chave bigint, ganho boolean"
_TOTAL_SCHEMA = "id_fornecedor string, valor decimal(28,2)"


def stream_purchase_summary(spark: SparkSession, source: str, state: str, checkpoint: str, bid_schema: StructType,
                            batch_bytes: int = BATCH_BYTES, max_batches: int | None = None,
                            name_glob: str | None = None) -> DataFrame:
    """Keep the purchase summary current while bid files arrive; returns the summary so far.

    Per batch: the distinct (supplier, tender, won) and (supplier, item, won) keys and the
    per-supplier award sum (repeats add again, as in batch). The summary merges them: a tender
    counts once per supplier, and is won when any batch saw it won.
    """
    won = F.col(bidding.AWARD) > 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(F.col(bidding.SUPPLIER).isNotNull()).withColumnRenamed(bidding.SUPPLIER, "id_fornecedor")
        for kind, key in (("compras", bidding.TENDER), ("itens", bidding.ITEM)):
            (b.groupBy("id_fornecedor", F.col(key).alias("chave")).agg(F.max(F.coalesce(won, F.lit(False))).alias("ganho"))
             .write.mode("overwrite").parquet(_batch_folder(f"{state}/{kind}", batch_id)))
        (b.groupBy("id_fornecedor").agg(F.sum(bidding.AWARD).cast("decimal(28,2)").alias("valor"))
         .write.mode("overwrite").parquet(_batch_folder(f"{state}/totais", batch_id)))

    if _run(_stream(spark, source, bid_schema, batch_bytes, name_glob), handle, checkpoint, max_batches=max_batches):
        for kind in ("compras", "itens"):
            _merge_batches(spark, f"{state}/{kind}", StructType.fromDDL(_PAIR_SCHEMA),
                           lambda keys: keys.groupBy("id_fornecedor", "chave").agg(F.max("ganho").alias("ganho")))
        _merge_batches(spark, f"{state}/totais", StructType.fromDDL(_TOTAL_SCHEMA),
                       lambda sums: sums.groupBy("id_fornecedor").agg(F.sum("valor").cast("decimal(28,2)").alias("valor")))
    return merged_purchase_summary(spark, state)


def merged_purchase_summary(spark: SparkSession, state: str) -> DataFrame:
    """The purchase summary from the partial tables written by :func:`stream_purchase_summary`."""
    pair_schema = StructType.fromDDL(_PAIR_SCHEMA)

    def counts(kind: str, total: str, won: str) -> DataFrame:
        keys = (_read_batches(spark, f"{state}/{kind}", pair_schema)
                .groupBy("id_fornecedor", "chave").agg(F.max("ganho").alias("ganho")))
        return keys.groupBy("id_fornecedor").agg(F.count(F.lit(1)).alias(total), F.count_if("ganho").alias(won))

    totals = (_read_batches(spark, f"{state}/totais", StructType.fromDDL(_TOTAL_SCHEMA))
              .groupBy("id_fornecedor").agg(F.sum("valor").cast("decimal(28,2)").alias("valor_homologado")))
    tenders = counts("compras", "qtd_compra", "qtd_compra_homolog")
    items = counts("itens", "qtd_item_compra", "qtd_item_compra_homolog")
    return (tenders.join(items, "id_fornecedor").join(totals, "id_fornecedor")
            .select("id_fornecedor", "qtd_compra", "qtd_item_compra", "qtd_compra_homolog", "qtd_item_compra_homolog",
                    "valor_homologado"))


# ---------------------------------------------------------------- penalty counts


def stream_penalty_counts(spark: SparkSession, source: str, fornecedor: DataFrame, pessoa: DataFrame, state: str,
                          checkpoint: str, occurrence_schema: StructType, as_of: dt.datetime = DEFAULT_AS_OF,
                          batch_bytes: int = BATCH_BYTES, max_batches: int | None = None,
                          name_glob: str | None = None) -> DataFrame:
    """Keep the per-supplier penalty counts current as occurrences are recorded.

    Each batch stores its distinct occurrences of penalties. They are attached to offenders once, at
    the end, against the registrations as they are then, so a record arriving years after its start
    still counts and registrations are not read for every batch.
    """
    kinds = F.col("id_tp_ocorrencia").isin(*codes.PENALTY_KINDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(kinds).distinct().write.mode("overwrite").parquet(_batch_folder(state, batch_id))

    if _run(_stream(spark, source, occurrence_schema, batch_bytes, name_glob), handle, checkpoint, max_batches=max_batches):
        _merge_batches(spark, state, occurrence_schema, lambda rows: rows.distinct())
    stored = _read_batches(spark, state, occurrence_schema)
    return penalties.supplier_penalty_counts(pessoa, penalties.supplier_penalties(stored, fornecedor), as_of)
