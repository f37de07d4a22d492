"""Publication: stage, check, then swap staging into live with one backup generation.

Tables live in a catalog database. A publication writes every table to ``<name>__stage``, runs
the checks against the staged copies, and only when all pass drops each ``<name>__backup``,
renames ``<name>`` to ``<name>__backup`` and ``<name>__stage`` to ``<name>``. A failed check drops
the staged tables made by this run and leaves every live and backup table as it was. The
renames are catalog operations, one per table, so readers can briefly see a mix of generations
between the first and the last rename (the swap itself is not atomic across tables). A journal
table names the tables while they are renamed; if the run stops there, the next publication of
the same tables first completes the swap.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

STAGE_SUFFIX = "__stage"
BACKUP_SUFFIX = "__backup"
JOURNAL_PREFIX = "publicacao_pendente_"
VIOLATIONS = "publicacao_violacoes"
LOAD_LOG = "carga_atualizada"

LOAD_LOG_SCHEMA = StructType([
    StructField("fonte", StringType(), False),
    StructField("dt_atualizacao_carga", TimestampNTZType(), True),
    StructField("dt_atualizacao_carga_anterior", TimestampNTZType(), True),
])


class PublishError(RuntimeError):
    """A staged table failed a check; nothing live was changed."""


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


Check = Callable[[SparkSession, dict[str, str]], list[str]]
Report = Callable[[SparkSession, dict[str, str]], DataFrame]


def _journal(database: str, names: list[str]) -> str:
    return f"{database}.{JOURNAL_PREFIX}{zlib.crc32(' '.join(sorted(names)).encode())}"


def _swap(spark: SparkSession, database: str, names: list[str]) -> None:
    """Live becomes backup and staging becomes live, for each table that is still staged.

    Each step looks at what is there, so a swap that stopped anywhere can be run again.
    """
    for name in names:
        live, staged, backup = (f"{database}.{name}{suffix}" for suffix in ("", STAGE_SUFFIX, BACKUP_SUFFIX))
        if not _exists(spark, staged):
            continue
        if _exists(spark, live):
            spark.sql(f"DROP TABLE IF EXISTS {_q(backup)}")
            spark.sql(f"ALTER TABLE {_q(live)} RENAME TO {_q(backup)}")
        spark.sql(f"ALTER TABLE {_q(staged)} RENAME TO {_q(live)}")


def finish_publication(spark: SparkSession, database: str, names: list[str]) -> bool:
    """Complete a publication of these tables that stopped while it renamed them; says whether there was one."""
    journal = _journal(database, names)
    if not _exists(spark, journal):
        return False
    _swap(spark, database, [r.tabela for r in spark.table(journal).collect()])
    spark.sql(f"DROP TABLE {_q(journal)}")
    return True


def publish_with_backup(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                        checks: list[Check] | None = None, clustered_by: dict[str, list[str]] | None = None,
                        parallel: int = 4, reports: dict[str, Report] | None = None) -> None:
    """Publish ``tables`` together into ``database``.

    ``checks`` receive the session and ``{name: staged table name}`` and return a list of
    problems; any problem aborts the publication. ``clustered_by`` names, per table, the lookup
    keys the staged files are range-partitioned and sorted by (see :func:`write_clustered`).
    Up to ``parallel`` staged tables are written at once (Spark runs jobs submitted from several
    driver threads concurrently, so small tables do not leave the cluster idle). ``reports`` are
    further tables, each made from the staged ones; checks can read them too.
    """
    finish_publication(spark, database, [*tables, *(reports or {})])
    from probity.sinks.tables import write_clustered

    def stage(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        target = f"{database}.{name}{STAGE_SUFFIX}"
        spark.sql(f"DROP TABLE IF EXISTS {_q(target)}")
        keys = (clustered_by or {}).get(name)
        if keys:
            write_clustered(df, keys).mode("overwrite").saveAsTable(target)
        else:
            df.write.mode("overwrite").saveAsTable(target)
        return name, target

    staged: dict[str, str] = {}
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(stage, item) for item in tables.items()]
            errors = []
            for future in futures:
                try:
                    name, target = future.result()
                    staged[name] = target
                except Exception as err:
                    errors.append(err)
            if errors:
                raise errors[0]
        made = dict(staged)
        for name, report in (reports or {}).items():
            staged[name] = stage((name, report(spark, made)))[1]
        problems = []
        for check in checks or []:
            problems.extend(check(spark, dict(staged)))
        if problems:
            raise PublishError("; ".join(problems))
    except Exception:
        for name in [*tables, *(reports or {})]:
            spark.sql(f"DROP TABLE IF EXISTS {_q(f'{database}.{name}{STAGE_SUFFIX}')}")
        raise
    spark.createDataFrame([(name,) for name in staged], "tabela string").coalesce(1).write.saveAsTable(_journal(database, list(staged)))
    finish_publication(spark, database, list(staged))


def key_check(keys: dict[str, list[str]], not_null: dict[str, list[str]] | None = None,
              parents: dict[str, tuple[list[str], str, list[str]]] | None = None,
              nullable_keys: tuple[str, ...] = ()) -> Check:
    """A publication check for primary keys, not-null columns and foreign keys of staged tables.

    ``parents`` maps a table to ``(columns, parent table, parent columns)``; the parent is looked
    up among the staged tables first, then as a catalog table. Tables named in ``nullable_keys``
    need unique keys only. If any constraint is violated, every violating key is written to the
    table ``publicacao_violacoes`` beside the staged ones, and the problems count them.
    """
    from probity.sinks.quality import key_violations

    def run(spark: SparkSession, staged: dict[str, str]) -> list[str]:
        found = []
        for name, target in staged.items():
            if name not in keys and name not in (not_null or {}) and name not in (parents or {}):
                continue
            df = spark.table(target)
            parent = None
            if parents and name in parents:
                cols, pname, pcols = parents[name]
                pdf = spark.table(staged.get(pname, pname)).select(*[F.col(c).alias(k) for c, k in zip(pcols, cols)])
                parent = (cols, pdf)
            bad = key_violations(df, keys.get(name, []), (not_null or {}).get(name, []), parent,
                                 null_keys=name in nullable_keys)
            found.append(bad.select(F.lit(name).alias("tabela"), "regra", "chave"))
        if not found:
            return []
        every = reduce(lambda a, b: a.unionByName(b), found)
        # One job checks every staged table; a row for each violated constraint comes back.
        counts = every.groupBy("tabela", "regra").agg(F.count(F.lit(1)).alias("n"), F.min("chave").alias("chave")).collect()
        if counts:
            database = next(iter(staged.values())).split(".")[0]
            every.write.mode("overwrite").saveAsTable(f"{database}.{VIOLATIONS}")
        return [f"{r.tabela}: {r.regra}, {r.n} keys such as {r.chave}" for r in sorted(counts)]

    return run


def record_load(log: DataFrame, source: str, at: dt.datetime) -> DataFrame:
    """Move ``source``'s last load time to 'previous' and stamp ``at``; other rows are unchanged.

    An unknown source changes nothing (the log is only updated, never extended).
    """
    hit = F.col("fonte") == source
    return log.select(
        "fonte",
        F.when(hit, F.lit(at.isoformat()).cast("timestamp_ntz")).otherwise(F.col("dt_atualizacao_carga"))
        .alias("dt_atualizacao_carga"),
        F.when(hit, F.col("dt_atualizacao_carga")).otherwise(F.col("dt_atualizacao_carga_anterior"))
        .alias("dt_atualizacao_carga_anterior"))


def init_load_log(spark: SparkSession, database: str, sources: list[str]) -> None:
    """Give each of these sources an empty row in the load log, unless it has one; creates the log if needed."""
    name = f"{database}.{LOAD_LOG}"
    known = {row.fonte for row in spark.table(name).select("fonte").collect()} if _exists(spark, name) else set()
    rows = [(s, None, None) for s in sources if s not in known]
    if rows:
        spark.createDataFrame(rows, LOAD_LOG_SCHEMA).write.mode("append").saveAsTable(name)


def update_load_log(spark: SparkSession, database: str, source: str, at: dt.datetime) -> DataFrame:
    """Publish the load log with ``source`` stamped at ``at`` (through stage, check and swap)."""
    name = f"{database}.{LOAD_LOG}"
    # The staged copy is written from the live log before any rename, so reading the table that
    # is about to be replaced is safe.
    publish_with_backup(spark, database, {LOAD_LOG: record_load(spark.table(name), source, at)})
    return spark.table(name)
