"""Scheduled jobs: rebuild a set of marts from the sources, check them, publish them together with
one backup generation and stamp the load log.

Each job returns the main published table, read back from the catalog. Intermediate results
that several marts reuse (the penalties) are persisted for the duration of
the publication; the published tables themselves are written once to staging and renamed, never
recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probity.codes import DEFAULT_AS_OF
from probity.operators import new_keys_only
from probity.plans import bidding, contracts, feeds, indicators, integrity, penalties, registry, signals
from probity.sinks import append_table, init_load_log, key_check, publish_with_backup, update_load_log, write_delimited
from probity.tables import Tables

# Load-log sources, one per job.
DAILY_SOURCE = "risco_diario"
MONTHLY_SOURCE = "contratos_mensal"
PERSON_SOURCE = "pessoa_mensal"
DEBARMENT_SOURCE = "lista_impedidos"
COMPANY_REGISTRY_SOURCE = "cadastro_empresas"
AMENDMENT_SOURCE = "termos_aditivos"
SANCTION_SOURCE = "sancoes"
PRICE_SOURCE = "precos"
SOURCES = [DAILY_SOURCE, MONTHLY_SOURCE, PERSON_SOURCE, DEBARMENT_SOURCE, COMPANY_REGISTRY_SOURCE, AMENDMENT_SOURCE,
           SANCTION_SOURCE, PRICE_SOURCE]

INDICATOR_TABLE = "fornecedor_indicadores"
HISTORY_TABLE = "fornecedor_historico"
VIOLATION_TABLE = "cadastro_violacoes"
CHANGE_TABLE = "fornecedor_indicador_mudanca"
SANCTION_TABLE, PERIOD_TABLE = "sancao", "sancao_periodo"
MEDIAN_TABLE = "preco_mediano"
AMENDMENT_TABLE, LOST_AMENDMENT_TABLE = "termo_aditivo_fato", "termo_aditivo_perdido"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _stamp(spark: SparkSession, database: str, source: str, run_at: dt.datetime | None) -> None:
    init_load_log(spark, database, SOURCES)
    update_load_log(spark, database, source, run_at or _now())


def daily_registry_risk_mart(spark: SparkSession, t: Tables, database: str, as_of=DEFAULT_AS_OF,
                             run_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the registry marts and the compliance indicator table; publish all together.

    Partners come from this run (never from the previous publication). Publication is refused,
    with nothing live changed, when a key check fails. Flaws that the sources are known to have do
    not stop it; they are published beside the marts, all of them.
    """
    pessoa, fornecedor = t.pessoa, t.fornecedor
    pens = penalties.supplier_penalties(t.ocorrencia, fornecedor).persist(StorageLevel.MEMORY_AND_DISK)
    marts = {
        "fornecedor": registry.supplier_master(pessoa),
        "fornecedor_complemento": registry.supplier_profile(fornecedor),
        "servidor": registry.civil_servants(t.vinculo_servico_publico),
        "fornecedor_socio": registry.supplier_partners(pessoa),
        "socio": registry.partner_network(pessoa, fornecedor),
        "fornecedor_penalidade": pens,
        "fornecedor_penalidade_forn": penalties.supplier_penalty_counts(pessoa, pens, as_of),
        "fornecedor_penalidade_socio": penalties.partner_penalty_counts(pessoa, pens, as_of),
        INDICATOR_TABLE: indicators.compliance_indicators(pessoa, fornecedor, t.vinculo_servico_publico,
                                                          t.ocorrencia, t.comprovante, pens, as_of),
    }
    check = key_check(
        keys={"fornecedor": ["id_pessoa"], "fornecedor_complemento": ["id_fornecedor"], "fornecedor_penalidade_forn": ["id_fornecedor"],
              "fornecedor_penalidade_socio": ["id_fornecedor"]},
        not_null={INDICATOR_TABLE: ["ordem"]},
        parents={"fornecedor_penalidade_forn": (["id_fornecedor"], "fornecedor", ["id_fornecedor"])})

    def violations(spark: SparkSession, staged: dict[str, str]) -> DataFrame:
        return registry.registry_key_violations(*[spark.table(staged[name]) for name in (
            "fornecedor", "servidor", "fornecedor_socio", "fornecedor_complemento", INDICATOR_TABLE)])

    publish_with_backup(spark, database, marts, checks=[check], reports={VIOLATION_TABLE: violations},
                        clustered_by={INDICATOR_TABLE: ["id_fornecedor", "ordem"],
                                      "fornecedor_penalidade": ["id_fornecedor"]})
    pens.unpersist()
    _stamp(spark, database, DAILY_SOURCE, run_at)
    return spark.table(f"{database}.{INDICATOR_TABLE}").select("id_fornecedor", "ordem", "valor", "icone", "status")


def monthly_contract_mart(spark: SparkSession, t: Tables, database: str, as_of=DEFAULT_AS_OF,
                          run_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the contract, purchase summary, bid history, contract history and behaviour tables.

    Everything is computed over the whole input in one plan per table (no key bands), checked,
    and published with one backup generation.
    """
    sc = contracts.supplier_contracts(t.contrato, t.termo_aditivo)
    # The summary reads the largest table and feeds two published tables, which are written
    # concurrently: it is built once, before the writes start (one row per supplier, so small).
    summary = bidding.purchase_summary(t.item_fornecedor).persist(StorageLevel.MEMORY_AND_DISK)
    summary.count()
    bids = bidding.bid_history(summary)
    history = contracts.active_contracts(sc, as_of).unionByName(contracts.expired_contracts(sc, as_of))
    behaviour = (bidding.appeal_ratio(t.recurso, t.proposta_item)
                 .unionByName(bidding.disqualification_ratio(t.proposta_item))
                 .unionByName(contracts.extended_contract_ratio(t.contrato, t.termo_aditivo)))
    marts = {
        "fornecedor_contrato": sc,
        "fornecedor_sumario_compra": summary,
        "fornecedor_historico_licitacao": bids,
        "fornecedor_historico_contrato": history,
        "fornecedor_comportamento": behaviour,
    }
    pk = ["id_fornecedor", "ordem"]
    check = key_check(keys={"fornecedor_contrato": ["id_cntr_contrato"], "fornecedor_sumario_compra": ["id_fornecedor"],
                            "fornecedor_historico_licitacao": pk, "fornecedor_historico_contrato": pk,
                            "fornecedor_comportamento": pk})
    publish_with_backup(spark, database, marts, checks=[check],
                        clustered_by={"fornecedor_contrato": ["id_fornecedor"]})
    summary.unpersist()
    _stamp(spark, database, MONTHLY_SOURCE, run_at)
    live = {name: spark.table(f"{database}.{name}") for name in marts}
    return integrity.all_history(live["fornecedor_historico_licitacao"], live["fornecedor_historico_contrato"],
                                 live["fornecedor_comportamento"])


def compliance_at(t: Tables, as_of) -> DataFrame:
    """The compliance indicators at a date, from the sources."""
    pens = penalties.supplier_penalties(t.ocorrencia, t.fornecedor)
    return indicators.compliance_indicators(t.pessoa, t.fornecedor, t.vinculo_servico_publico, t.ocorrencia, t.comprovante, pens, as_of)


def compliance_change_load(spark: SparkSession, t: Tables, database: str, work: str, export: str, before, after) -> DataFrame:
    """Find the indicators that changed between two dates, add them to the history and export them.

    The history takes each (date, supplier, indicator) once, so a rerun adds nothing. The changes
    are written to ``work`` first, a new folder, and read from there by both outputs. ``export``
    gets tab-separated UTF-8 text with a header.
    """
    changes = indicators.compliance_changes(compliance_at(t, before), compliance_at(t, after), after)
    changes.write.parquet(work)
    changes = spark.read.schema(changes.schema).parquet(work)
    history, new = f"{database}.{CHANGE_TABLE}", changes
    if spark.catalog.tableExists(history):
        new = new_keys_only(changes, spark.table(history), ["data", "id_fornecedor", "ordem"])
    append_table(new, history)
    write_delimited(changes, export)
    return changes


def amendment_fact_load(spark: SparkSession, t: Tables, database: str, work: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the amendment fact together with the number of amendments lost for each reason.

    The joined amendments are written to ``work``, a new folder, and read from there by both tables.
    """
    described = contracts.described_amendments(t.termo_aditivo, t.contrato, t.contrato_gestao, t.rotulo)
    described.write.parquet(work)
    described = spark.read.schema(described.schema).parquet(work)
    publish_with_backup(spark, database, {
        AMENDMENT_TABLE: described.where("falta IS NULL").drop("falta"),
        LOST_AMENDMENT_TABLE: described.where("falta IS NOT NULL").groupBy("falta").agg(F.count(F.lit(1)).alias("termos")),
    }, checks=[key_check(keys={AMENDMENT_TABLE: ["id_tmad_termo_aditivo"]})])
    _stamp(spark, database, AMENDMENT_SOURCE, run_at)
    return spark.table(f"{database}.{AMENDMENT_TABLE}")


def sanction_periods_mart(spark: SparkSession, t: Tables, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Publish all single sanctions of both lists together with the continuous periods that they make."""
    singles = signals.single_sanctions(penalties.supplier_penalties(t.ocorrencia, t.fornecedor), feeds.debarred_parties(t.sancao_ceis))
    publish_with_backup(
        spark, database, {SANCTION_TABLE: singles},
        reports={PERIOD_TABLE: lambda spark, staged: signals.sanction_periods(spark.table(staged[SANCTION_TABLE]))},
        checks=[key_check(keys={PERIOD_TABLE: ["id_fornecedor", "inicio"]})])
    _stamp(spark, database, SANCTION_SOURCE, run_at)
    return spark.table(f"{database}.{PERIOD_TABLE}")


def item_price_review(spark: SparkSession, t: Tables, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the median price per code and year, then compare every contract item with it."""
    prices = signals.item_prices(t.item_contrato, t.contrato)
    publish_with_backup(spark, database, {MEDIAN_TABLE: signals.median_prices(prices)}, checks=[key_check(keys={MEDIAN_TABLE: ["codigo", "ano"]})])
    _stamp(spark, database, PRICE_SOURCE, run_at)
    return signals.item_price_review(prices, spark.table(f"{database}.{MEDIAN_TABLE}"))


def person_snapshot_load(spark: SparkSession, t: Tables, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the distinct person snapshot with one backup generation."""
    publish_with_backup(spark, database, {"pessoa": registry.person_snapshot(t.pessoa)},
                        checks=[key_check(keys={"pessoa": ["id_pessoa"]})])
    _stamp(spark, database, PERSON_SOURCE, run_at)
    return spark.table(f"{database}.pessoa")


def debarred_parties_load(spark: SparkSession, t: Tables, database: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Replace the typed debarment list in full and stamp the load log."""
    publish_with_backup(spark, database, {"dados_ceis": feeds.debarred_parties(t.sancao_ceis)})
    _stamp(spark, database, DEBARMENT_SOURCE, run_at)
    return spark.table(f"{database}.dados_ceis")


def company_registry_load(spark: SparkSession, lines: DataFrame, database: str,
                          run_at: dt.datetime | None = None) -> DataFrame:
    """Replace the company and partner tables from landed registry lines, with rejects and counts.

    The lines are parsed without a shuffle; rejected lines go to ``receita_rejeitadas`` with file
    and line number, and ``receita_contagens`` reports lines read and rejected per file.
    """
    publish_with_backup(spark, database, {
        "dados_receita_cnpj": feeds.registry_companies(lines),
        "dados_receita_socios": feeds.registry_partners(lines),
        "receita_rejeitadas": feeds.registry_rejects(lines),
        "receita_contagens": feeds.registry_load_counts(lines),
    })
    _stamp(spark, database, COMPANY_REGISTRY_SOURCE, run_at)
    return spark.table(f"{database}.dados_receita_cnpj")


def scorecard(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-supplier scorecard computed from the sources in one plan."""
    pens = penalties.supplier_penalties(t.ocorrencia, t.fornecedor)
    ind = indicators.compliance_indicators(t.pessoa, t.fornecedor, t.vinculo_servico_publico, t.ocorrencia,
                                           t.comprovante, pens, as_of)
    sc = contracts.supplier_contracts(t.contrato, t.termo_aditivo)
    history = contracts.active_contracts(sc, as_of).unionByName(contracts.expired_contracts(sc, as_of))
    return integrity.supplier_scorecard(
        ind, penalties.supplier_penalty_counts(t.pessoa, pens, as_of),
        penalties.partner_penalty_counts(t.pessoa, pens, as_of), bidding.purchase_summary(t.item_fornecedor),
        history).where(F.col("id_fornecedor").isNotNull())


def _monthly_sql() -> str:
    from probity.plans.bidding import APPEAL_RATIO_SQL, BID_HISTORY_SQL, DISQUALIFICATION_RATIO_SQL
    from probity.plans.contracts import ACTIVE_CONTRACTS_SQL, EXPIRED_CONTRACTS_SQL, EXTENDED_CONTRACT_RATIO_SQL
    parts = [("licitacoes", BID_HISTORY_SQL), ("contratos", ACTIVE_CONTRACTS_SQL), ("contratos", EXPIRED_CONTRACTS_SQL),
             ("comportamento", APPEAL_RATIO_SQL), ("comportamento", DISQUALIFICATION_RATIO_SQL),
             ("comportamento", EXTENDED_CONTRACT_RATIO_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{tab}' AS tabela, id_fornecedor, ordem, valor FROM ({sql}) q{i}" for i, (tab, sql) in enumerate(parts))


# What the monthly job returns: the three history tables tagged by table.
MONTHLY_CONTRACT_MART_SQL = _monthly_sql()
# What the daily job returns: the compliance indicator table.
DAILY_REGISTRY_RISK_MART_SQL = indicators.COMPLIANCE_INDICATORS_SQL
REGISTRY_KEY_VIOLATIONS_SQL = registry.registry_key_violations_sql(indicators.COMPLIANCE_INDICATORS_SQL)
