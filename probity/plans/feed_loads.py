"""Loads of the landed feeds: each replaces its tables in full and keeps one backup generation.

What a load cannot read is published with it, in a table named after the first one with the
ending ``_rejeitados``, so that every landed file or record is either loaded or listed there. The
load log gets the time of each load.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probity.plans import feeds
from probity.sinks import init_load_log, publish_with_backup, update_load_log
from probity.sources import archive_rejects, json_records, json_rejects

REJECTED = "_rejeitados"


def replace_feed(spark: SparkSession, database: str, tables: dict[str, DataFrame], rejects: DataFrame | None = None,
                 run_at: dt.datetime | None = None, **publication) -> DataFrame:
    """Publish a feed's tables together with its rejects; returns the first table, which also names the feed in the log."""
    main = next(iter(tables))
    publish_with_backup(spark, database, tables if rejects is None else {**tables, main + REJECTED: rejects}, **publication)
    init_load_log(spark, database, [main])
    update_load_log(spark, database, main, run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    return spark.table(f"{database}.{main}")


def barred_nonprofits(spark: SparkSession, archives: DataFrame, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Barred non-profits from zipped CSV files ``(path, content)``; payloads that are no archive are rejected."""
    return replace_feed(spark, database, {"dados_cepim": feeds.barred_nonprofits_from_archives(archives)}, archive_rejects(archives), run_at)


def leniency_agreements(spark: SparkSession, documents: DataFrame, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Leniency agreements from JSON documents ``(path, body)``; documents that cannot be parsed are rejected."""
    return replace_feed(spark, database, {"dados_leniencia": feeds.leniency_agreements_from_documents(documents)},
                        json_rejects(documents, feeds.LENIENCY_SCHEMA).select("path", "motivo"), run_at)


def punished_companies(spark: SparkSession, documents: DataFrame, database: str, run_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The ten tables of punished companies, published together, from JSON documents ``(path, body)``.

    The documents are parsed once for all tables. Returns the published tables by the name of their part of the record.
    """
    records = json_records(documents, feeds.PUNISHED_SCHEMA).persist(StorageLevel.DISK_ONLY)
    try:
        parts = feeds.punished_companies(records)
        names = {part: part if part == "dados_cnep" else f"cnep_{part}" for part in parts}
        replace_feed(spark, database, {names[part]: df for part, df in parts.items()},
                     json_rejects(documents, feeds.PUNISHED_SCHEMA).select("path", "motivo"), run_at)
    finally:
        records.unpersist()
    return {part: spark.table(f"{database}.{name}") for part, name in names.items()}


def disqualified_officials(spark: SparkSession, path: str, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """People barred from public office, from the CSV files under ``path``."""
    return replace_feed(spark, database, {"dados_inabilitados": feeds.disqualified_officials_from_files(spark, path)}, run_at=run_at)


def _deputy_rejects(listing: DataFrame, details: DataFrame) -> DataFrame:
    broken = json_rejects(details, feeds.DEPUTY_DETAIL_SCHEMA, envelope="dados", single=True)
    return (json_rejects(listing, feeds.DEPUTY_LISTING_SCHEMA, envelope="dados").select("path", "motivo")
            .unionByName(broken.select(F.col("uri").alias("path"), "motivo")))


def deputies(spark: SparkSession, listing: DataFrame, details: DataFrame, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Deputies from listing documents and one response each; broken listings and responses are rejected."""
    return replace_feed(spark, database, {"deputados": feeds.deputies_from_documents(listing, details)}, _deputy_rejects(listing, details), run_at)


def senators(spark: SparkSession, archives: DataFrame, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Senators from zipped yearly candidate files; payloads that are no archive are rejected."""
    return replace_feed(spark, database, {"senadores": feeds.senators_from_archives(archives)}, archive_rejects(archives), run_at)


def legislators(spark: SparkSession, listing: DataFrame, details: DataFrame, archives: DataFrame, database: str,
                run_at: dt.datetime | None = None) -> DataFrame:
    """Both houses and the table that joins them, published together, so that they never differ."""
    both = lambda spark, staged: feeds.legislators(spark.table(staged["deputados"]), spark.table(staged["senadores"]))
    replace_feed(spark, database, {"deputados": feeds.deputies_from_documents(listing, details),
                                   "senadores": feeds.senators_from_archives(archives)},
                 _deputy_rejects(listing, details).unionByName(archive_rejects(archives)), run_at, reports={"legisladores": both})
    return spark.table(f"{database}.legisladores")


def report_sanctions(spark: SparkSession, pages: DataFrame, database: str, header: str = "", run_at: dt.datetime | None = None) -> DataFrame:
    """State sanctions from report pages; records that cannot be split into fields are rejected with their text.

    The pages usually come from a document decoder, so they are read once for both tables.
    """
    pages = pages.persist(StorageLevel.DISK_ONLY)
    try:
        accepted, rejected = feeds.report_sanctions(pages, header=header)
        return replace_feed(spark, database, {"sancoes_relatorio": accepted}, rejected, run_at)
    finally:
        pages.unpersist()


def sheet_sanctions(spark: SparkSession, exports: list[DataFrame], database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """State sanctions merged from one export per status."""
    return replace_feed(spark, database, {"sancoes_planilha": feeds.sheet_sanctions(exports)}, run_at=run_at)


def html_sanctions(spark: SparkSession, exports: DataFrame, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Restrictions, fines and warnings from HTML exports ``(path, html)``; files of an unknown kind are rejected."""
    return replace_feed(spark, database, {"sancoes_html": feeds.html_sanctions(exports)}, feeds.html_rejects(exports), run_at)
