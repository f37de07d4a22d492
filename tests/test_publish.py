"""Publication with one backup generation, refused publications and the load log."""

import datetime as dt
import tempfile
import uuid

import pytest

from probity import runs, sinks
from probity.plans import jobs
from probity.sinks import publish
from probity.tables import Tables


@pytest.fixture()
def database(spark):
    name = f"pub_{uuid.uuid4().hex[:8]}"
    sinks.ensure_database(spark, name, tempfile.mkdtemp(prefix="probity-db-"))
    return name


def test_backup_generation(spark, database):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    sinks.publish_with_backup(spark, database, {"t": first})
    assert not spark.catalog.tableExists(f"{database}.t__backup")
    sinks.publish_with_backup(spark, database, {"t": second})
    assert spark.table(f"{database}.t").count() == 2
    assert [tuple(r) for r in spark.table(f"{database}.t__backup").collect()] == [(1, "a")]
    assert not spark.catalog.tableExists(f"{database}.t__stage")


def test_failed_check_changes_nothing(spark, database):
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.publish_with_backup(spark, database, {"a": good, "b": good})
    duplicated = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    check = sinks.key_check(keys={"b": ["k"]})
    with pytest.raises(sinks.PublishError):
        sinks.publish_with_backup(spark, database, {"a": duplicated.limit(1), "b": duplicated}, checks=[check])
    assert [tuple(r) for r in spark.table(f"{database}.a").collect()] == [(1, "a")]
    assert [tuple(r) for r in spark.table(f"{database}.b").collect()] == [(1, "a")]
    assert not spark.catalog.tableExists(f"{database}.a__stage")


def test_key_violations(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 99)], "k int, fk int")
    parent = spark.createDataFrame([(10,), (11,), (12,)], "fk int")
    got = {tuple(r) for r in sinks.key_violations(df, ["k"], parent=(["fk"], parent)).collect()}
    assert got == {("duplicate", "1"), ("null:k", ""), ("missing_parent", "99")}


def test_split_rejects_keeps_every_row(spark):
    df = spark.createDataFrame([("abc",), ("abcdef",), (None,)], "s string")
    good, bad = sinks.split_rejects(df, sinks.width_rules({"s": 3}))
    assert good.count() + bad.count() == df.count()
    assert [r.motivos for r in bad.collect()] == [["too_long:s"]]


def test_load_log_updates_known_source_only(spark, database):
    at1, at2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    sinks.init_load_log(spark, database, ["a", "b"])
    sinks.update_load_log(spark, database, "a", at1)
    log = sinks.update_load_log(spark, database, "a", at2)
    rows = {r.fonte: (r.dt_atualizacao_carga, r.dt_atualizacao_carga_anterior) for r in log.collect()}
    assert rows == {"a": (at2, at1), "b": (None, None)}
    unknown = sinks.update_load_log(spark, database, "zzz", at2)
    assert {r.fonte for r in unknown.collect()} == {"a", "b"}


def test_daily_job_publishes_twice(spark, sf0001, database):
    t = Tables(spark, sf0001)
    first = jobs.daily_registry_risk_mart(spark, t, database, run_at=dt.datetime(2024, 6, 15)).count()
    second = jobs.daily_registry_risk_mart(spark, t, database, run_at=dt.datetime(2024, 6, 16)).count()
    assert first == second > 0
    assert spark.table(f"{database}.fornecedor_indicadores__backup").count() == first
    log = {r.fonte: r for r in spark.table(f"{database}.carga_atualizada").collect()}
    assert log[jobs.DAILY_SOURCE].dt_atualizacao_carga == dt.datetime(2024, 6, 16)
    assert log[jobs.DAILY_SOURCE].dt_atualizacao_carga_anterior == dt.datetime(2024, 6, 15)


def test_clustered_write_sorts_files_and_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from probity.sinks import write_clustered

    # Half of the rows share one key, the rest have their own.
    rows = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.format_string("k%05d", "id")).alias("chave"),
        F.col("id").alias("valor"))
    path = tempfile.mkdtemp(prefix="probity-clustered-") + "/t"
    write_clustered(rows, ["chave"], partitions=8).parquet(path)
    back = spark.read.parquet(path).withColumn("arquivo", F.input_file_name())
    assert back.count() == 4000 and back.select("valor").distinct().count() == 4000
    files = {}
    for r in back.select("arquivo", "chave").collect():
        files.setdefault(r.arquivo, []).append(r.chave)
    for keys in files.values():
        assert keys == sorted(keys)
    assert sum(1 for keys in files.values() if "hot" in keys) > 1


def test_bucketed_tables_join_without_a_shuffle(spark, database):
    from pyspark.sql import functions as F

    from probity.sinks import write_bucketed

    left = spark.range(0, 2000).select(F.format_string("s%04d", F.col("id") % 300).alias("chave"),
                                       F.col("id").alias("a"))
    right = spark.range(0, 300).select(F.format_string("s%04d", "id").alias("chave"), (F.col("id") * 2).alias("b"))
    write_bucketed(left, f"{database}.esquerda", ["chave"], 8)
    write_bucketed(right, f"{database}.direita", ["chave"], 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{database}.esquerda").join(spark.table(f"{database}.direita"), "chave")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("stop", ["DROP TABLE IF EXISTS", "RENAME TO `{db}`.`a__backup`", "RENAME TO `{db}`.`a`", "RENAME TO `{db}`.`b`"])
def test_stopped_publication_is_completed(spark, database, monkeypatch, stop):
    """The run stops at one of the statements that swap the tables; the next run finds nothing missing."""
    old, new, newest = (spark.createDataFrame([(k,)], "k int") for k in (1, 2, 3))
    sinks.publish_with_backup(spark, database, {"a": old, "b": old})
    real = publish._swap

    class Stopping:
        catalog = spark.catalog

        @staticmethod
        def sql(text):
            if stop.format(db=database) in text:
                raise KeyboardInterrupt
            return spark.sql(text)

    monkeypatch.setattr(publish, "_swap", lambda _, *rest: real(Stopping, *rest))
    with pytest.raises(KeyboardInterrupt):
        sinks.publish_with_backup(spark, database, {"a": new, "b": new})
    monkeypatch.undo()
    assert publish.finish_publication(spark, database, ["b", "a"])
    for name in ("a", "b"):
        assert [spark.table(f"{database}.{name}{end}").first().k for end in ("", "__backup")] == [2, 1]
        assert not spark.catalog.tableExists(f"{database}.{name}__stage")
    assert not publish.finish_publication(spark, database, ["a", "b"])
    sinks.publish_with_backup(spark, database, {"a": newest, "b": newest})
    assert spark.table(f"{database}.a__backup").first().k == 2


def test_refused_publication_lists_every_violation(spark, database):
    twice = spark.range(40).selectExpr("id % 20 AS k")
    with pytest.raises(sinks.PublishError, match="a: duplicate, 20 keys"):
        sinks.publish_with_backup(spark, database, {"a": twice}, checks=[sinks.key_check(keys={"a": ["k"]})])
    assert spark.table(f"{database}.{publish.VIOLATIONS}").count() == 20


def test_daily_job_lists_known_flaws(spark, odd, database):
    jobs.daily_registry_risk_mart(spark, Tables(spark, odd), database)
    listed = {tuple(r) for r in spark.table(f"{database}.{jobs.VIOLATION_TABLE}").collect()}
    assert listed == {tuple(r) for r in runs.run_registry_key_violations(spark, odd).collect()} and listed


def test_changes_enter_the_history_once(spark, sf0001, database):
    t, root = Tables(spark, sf0001), tempfile.mkdtemp(prefix="probity-changes-")
    def load(run, before="2022-06-15", after="2024-06-15"):
        return jobs.compliance_change_load(spark, t, database, f"{root}/{run}", f"{root}/text{run}", before, after)
    first = load(1)
    history = spark.table(f"{database}.{jobs.CHANGE_TABLE}")
    assert history.count() == first.count() > 0
    assert load(2).count() == first.count() and spark.table(history_name := f"{database}.{jobs.CHANGE_TABLE}").count() == first.count()
    text = spark.read.csv(f"{root}/text1", sep="\t", header=True)
    assert text.columns == first.columns and text.count() == first.count()
    assert load(3, "2024-06-15", "2024-06-15").count() == 0
    back = load(4, "2024-06-15", "2022-06-15")
    sides = ["id_fornecedor", "ordem", "valor_antes", "icone_antes", "valor_depois", "icone_depois"]
    swapped = [*sides[:2], *sides[4:], *sides[2:4]]
    assert sorted(map(str, back.select(sides).collect())) == sorted(map(str, first.select(
        [first[a].alias(b) for a, b in zip(swapped, sides, strict=True)]).collect()))
    assert spark.table(history_name).count() == 2 * first.count()


def test_lost_amendments_are_counted(spark, sf001, database):
    t = Tables(spark, sf001)
    fact = jobs.amendment_fact_load(spark, t, database, tempfile.mkdtemp(prefix="probity-amend-") + "/x")
    lost = {r.falta: r.termos for r in spark.table(f"{database}.{jobs.LOST_AMENDMENT_TABLE}").collect()}
    assert fact.count() + sum(lost.values()) == t.termo_aditivo.count()
    assert {"contrato", "contrato_gestao", "orgao"} <= set(lost) and len(fact.columns) == 31
