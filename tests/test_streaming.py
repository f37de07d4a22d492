"""Incremental loads: after any number of stops and restarts the result equals the batch result."""

import tempfile

from probity import streaming
from probity.plans import bidding, feeds, penalties
from probity.streaming import incremental
from probity.tables import read_table
from tests.oracle import multiset


def _land(df, folder: str, key: str, parts: int) -> None:
    """Write ``df`` as ``parts`` separate landed files, in order of ``key``."""
    df.repartitionByRange(parts, key).sortWithinPartitions(key).write.parquet(folder)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="probity-stream-")


def test_purchase_summary_stream_resumes(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    root = _scratch()
    _land(bids, f"{root}/in", "id_itfn_item_fornecedor", 6)
    state, ckpt = f"{root}/state", f"{root}/ckpt"
    streaming.stream_purchase_summary(spark, f"{root}/in", state, ckpt, bids.schema, batch_bytes=1, max_batches=2)
    partial = streaming.merged_purchase_summary(spark, state).count()
    final = streaming.stream_purchase_summary(spark, f"{root}/in", state, ckpt, bids.schema)
    expected = bidding.purchase_summary(bids)
    assert multiset(final.collect()) == multiset(expected.collect())
    assert 0 < partial <= expected.count()
    # A rerun with every file already processed changes nothing.
    again = streaming.stream_purchase_summary(spark, f"{root}/in", state, ckpt, bids.schema)
    assert multiset(again.collect()) == multiset(expected.collect())


def test_registry_ingest_resumes(spark, sf001):
    lines = read_table(spark, sf001, "receita_linha")
    root = _scratch()
    # Each landed file holds whole registry files (all lines of an arquivo land together).
    lines.repartition(4, "arquivo").write.parquet(f"{root}/in")
    args = (spark, f"{root}/in", f"{root}/out", f"{root}/rej", f"{root}/ckpt", lines.schema)
    streaming.ingest_registry_files(*args, batch_bytes=1, max_batches=1)
    final = streaming.ingest_registry_files(*args)
    assert multiset(final.collect()) == multiset(feeds.registry_companies(lines).collect())
    rejected = spark.read.parquet(f"{root}/rej").count()
    assert rejected == feeds.registry_rejects(lines).count()


def test_penalty_counts_count_late_records(spark, sf001):
    occ = read_table(spark, sf001, "ocorrencia")
    fornecedor = read_table(spark, sf001, "fornecedor")
    pessoa = read_table(spark, sf001, "pessoa")
    root = _scratch()
    # Records arrive in order of registration, so some start long before they arrive.
    _land(occ, f"{root}/in", "dt_registro", 5)
    args = (spark, f"{root}/in", fornecedor, pessoa, f"{root}/state", f"{root}/ckpt", occ.schema)
    streaming.stream_penalty_counts(*args, batch_bytes=1, max_batches=3)
    final = streaming.stream_penalty_counts(*args)
    expected = penalties.supplier_penalty_counts(pessoa, penalties.supplier_penalties(occ, fornecedor))
    assert multiset(final.collect()) == multiset(expected.collect())


def test_batches_by_bytes_and_merged_state(spark, sf001, monkeypatch):
    """Many small files take one batch; many stored batches are merged, and later files still count."""
    bids, root = read_table(spark, sf001, "item_fornecedor"), _scratch()
    early, late = bids.where("id_itfn_item_fornecedor % 3 > 0"), bids.where("id_itfn_item_fornecedor % 3 = 0")
    _land(early, f"{root}/in/a", "id_itfn_item_fornecedor", 40)
    args = (spark, f"{root}/in/*", f"{root}/one", f"{root}/ckpt1", bids.schema)
    assert multiset(streaming.stream_purchase_summary(*args).collect()) == multiset(bidding.purchase_summary(early).collect())
    assert len(incremental._numbered(spark, f"{root}/one/itens", "lote")) == 1
    monkeypatch.setattr(incremental, "MERGE_AFTER", 3)
    args = (spark, f"{root}/in/*", f"{root}/many", f"{root}/ckpt2", bids.schema)
    streaming.stream_purchase_summary(*args, batch_bytes=50_000)
    batches = incremental._numbered(spark, f"{root}/many/itens", "lote")
    assert len(batches) > 3 and incremental._numbered(spark, f"{root}/many/itens", "ate") == batches[-1:]
    _land(late, f"{root}/in/b", "id_itfn_item_fornecedor", 3)
    final = streaming.stream_purchase_summary(*args)
    assert multiset(final.collect()) == multiset(bidding.purchase_summary(bids).collect())
