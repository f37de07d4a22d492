"""Ready-to-run queries: each takes a Spark session and a landing folder of source tables.

These are the entry points a scheduler (or a notebook) calls; each reads only the tables it
needs, lazily, and returns the result DataFrame without triggering it, except the jobs that
publish tables or drive a stream, which run their writes and then return the published result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probity import sinks, streaming
from probity.codes import DEFAULT_AS_OF
from probity.plans import bidding, contracts, feeds, indicators, integrity, jobs, penalties, registry, screening, signals
from probity.session import scratch_path
from probity.tables import Tables

# ---------------------------------------------------------------- registry marts


def run_supplier_master(spark: SparkSession, folder: str) -> DataFrame:
    return registry.supplier_master(Tables(spark, folder).pessoa)


def run_supplier_profile(spark: SparkSession, folder: str) -> DataFrame:
    return registry.supplier_profile(Tables(spark, folder).fornecedor)


def run_civil_servants(spark: SparkSession, folder: str) -> DataFrame:
    return registry.civil_servants(Tables(spark, folder).vinculo_servico_publico)


def run_supplier_partners(spark: SparkSession, folder: str, include_self: bool = True) -> DataFrame:
    return registry.supplier_partners(Tables(spark, folder).pessoa, include_self)


def run_partner_network(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return registry.partner_network(t.pessoa, t.fornecedor)


def run_person_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return registry.person_snapshot(Tables(spark, folder).pessoa)


def run_pad_supplier_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return registry.pad_supplier_tax_ids(Tables(spark, folder).pessoa)


def run_first_posting_per_servant(spark: SparkSession, folder: str) -> DataFrame:
    return registry.first_posting_per_servant(Tables(spark, folder).vinculo_servico_publico)


def run_latest_certificate_per_issuer(spark: SparkSession, folder: str) -> DataFrame:
    return registry.latest_certificate_per_issuer(Tables(spark, folder).comprovante)


def run_servant_partner_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return registry.servant_partner_detail(t.pessoa, t.vinculo_servico_publico)


# ---------------------------------------------------------------- penalties and indicators


def _penalties(t: Tables) -> DataFrame:
    return penalties.supplier_penalties(t.ocorrencia, t.fornecedor)


def run_supplier_penalties(spark: SparkSession, folder: str) -> DataFrame:
    return _penalties(Tables(spark, folder))


def run_supplier_penalty_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return penalties.supplier_penalty_counts(t.pessoa, _penalties(t), as_of)


def run_partner_penalty_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return penalties.partner_penalty_counts(t.pessoa, _penalties(t), as_of)


def run_indicator_accreditation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return indicators.indicator_accreditation(t.pessoa, t.fornecedor, as_of)


def run_indicator_impediment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return indicators.indicator_impediment(t.fornecedor, t.ocorrencia, as_of)


def run_indicator_active_penalties(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return indicators.indicator_active_penalties(_penalties(Tables(spark, folder)), as_of)


def run_indicator_servant_link(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return indicators.indicator_servant_link(t.pessoa, t.vinculo_servico_publico)


def run_indicator_federal_compliance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return indicators.indicator_federal_compliance(t.fornecedor, t.comprovante, as_of)


def run_indicator_local_compliance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return indicators.indicator_local_compliance(t.fornecedor, t.comprovante, as_of)


# ---------------------------------------------------------------- contracts


def _contracts(t: Tables) -> DataFrame:
    return contracts.supplier_contracts(t.contrato, t.termo_aditivo)


def run_supplier_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return _contracts(Tables(spark, folder))


def run_effective_contract_end(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contracts.effective_contract_end(t.contrato, t.termo_aditivo)


def run_active_contracts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return contracts.active_contracts(_contracts(Tables(spark, folder)), as_of)


def run_expired_contracts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return contracts.expired_contracts(_contracts(Tables(spark, folder)), as_of)


def run_extended_contract_ratio(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contracts.extended_contract_ratio(t.contrato, t.termo_aditivo)


def run_contract_amendment_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contracts.contract_amendment_totals(t.contrato, t.termo_aditivo)


def run_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contracts.source_key_violations(t.item_fornecedor, t.contrato, t.termo_aditivo)


def run_contract_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of known contracts; descriptions and material or service codes come from the warehouse's labels."""
    t = Tables(spark, folder)
    items = t.item_contrato.distinct()
    labels = t.rotulo.distinct()
    purchase = labels.where("no_dominio = 'id_itcp_item_compra'").select(
        F.col("cd_rotulo").alias("id_itcp_item_compra"), F.col("ds_rotulo").alias("ds_itcp_item_compra"))
    kinds = labels.where("no_dominio = 'id_itcp_tp_cod_mat_serv'").select(
        F.col("cd_rotulo").alias("id_itcp_tp_cod_mat_serv"), F.col("cd_superior").cast("int").alias("id_itcp_tp_material_servico"))
    keys = items.select("id_itct_item_contrato", "ch_itct_item_contrato_edit").distinct()
    return contracts.contract_items(items.drop("ch_itct_item_contrato_edit"), keys, purchase, kinds, t.contrato)


def run_price_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Price-agreement items in force and expired per supplier; a supplier listed twice for an item counts once."""
    items = Tables(spark, folder).ata_item
    suppliers = items.select("codigoitematasrp", F.explode("identificacao").alias("identificacao")).where(
        "identificacao IS NOT NULL").distinct()
    return bidding.price_agreement_counts(suppliers, items.drop("identificacao").distinct())


# ---------------------------------------------------------------- bidding


def run_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.purchase_summary(Tables(spark, folder).item_fornecedor)


def run_bid_history(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.bid_history(bidding.purchase_summary(Tables(spark, folder).item_fornecedor))


def run_appeal_ratio(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bidding.appeal_ratio(t.recurso, t.proposta_item)


def run_disqualification_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.disqualification_ratio(Tables(spark, folder).proposta_item)


def run_supplier_awards_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.supplier_awards_by_year(Tables(spark, folder).item_fornecedor)


def run_top_suppliers_by_awarded_value(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return bidding.top_suppliers_by_awarded_value(bidding.purchase_summary(Tables(spark, folder).item_fornecedor), k)


def run_approx_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.approx_purchase_summary(Tables(spark, folder).item_fornecedor)


def run_approx_bidders_per_tender(spark: SparkSession, folder: str) -> DataFrame:
    return bidding.approx_bidders_per_tender(Tables(spark, folder).item_fornecedor)


def run_item_key_bands(spark: SparkSession, folder: str, width: int = 500_000) -> DataFrame:
    return bidding.item_key_bands(Tables(spark, folder).item_fornecedor, width)


# ---------------------------------------------------------------- landed feeds


def run_debarred_parties(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.debarred_parties(Tables(spark, folder).sancao_ceis)


def run_split_sanctioned_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.split_sanctioned_tax_id(Tables(spark, folder).sancao_ceis)


def run_distinct_sanction_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.distinct_sanction_rows(Tables(spark, folder).sancao_ceis)


def run_profile_widths(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.sanction_list_widths(Tables(spark, folder).sancao_ceis)


def run_company_registry(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.registry_companies(Tables(spark, folder).receita_linha)


def run_registry_partners(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.registry_partners(Tables(spark, folder).receita_linha)


def run_registry_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.registry_load_counts(Tables(spark, folder).receita_linha)


def run_last_download_link(spark: SparkSession, folder: str, feed: str = "ceis", base: str = "") -> DataFrame:
    return feeds.last_download_link(Tables(spark, folder).pages, feed, base)


def run_labelled_resource_link(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.labelled_resource_link(Tables(spark, folder).pages)


def run_html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.html_table_rows(Tables(spark, folder).pages)


# ---------------------------------------------------------------- integrity signals


def run_contracts_signed_while_blocked(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return integrity.contracts_signed_while_blocked(t.contrato, t.fornecedor, t.ocorrencia)


def run_debarred_with_active_contracts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return integrity.debarred_with_active_contracts(feeds.debarred_parties(t.sancao_ceis), _contracts(t), as_of)


def run_shared_partner_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.shared_partner_suppliers(Tables(spark, folder).pessoa)


def run_ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.ownership_groups(Tables(spark, folder).pessoa)


def run_related_bidders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return screening.related_bidders(t.item_fornecedor, t.pessoa)


def run_debarred_partner_screening(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return screening.debarred_partner_screening(feeds.debarred_parties(t.sancao_ceis), t.pessoa, t.fornecedor, as_of)


def run_undeclared_partners(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return screening.undeclared_partners(feeds.registry_partners(t.receita_linha), t.fornecedor, t.pessoa)


def run_debarment_distance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, root = Tables(spark, folder), scratch_path(spark, "debarment-distance")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    return signals.debarment_distance(t.pessoa, feeds.debarred_parties(t.sancao_ceis), keep, as_of)


def run_never_winning_bidders(spark: SparkSession, folder: str) -> DataFrame:
    return signals.never_winning_bidders(Tables(spark, folder).item_fornecedor)


def run_registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return signals.registry_reconciliation(feeds.registry_companies(t.receita_linha), t.fornecedor, registry.supplier_master(t.pessoa))


# ---------------------------------------------------------------- jobs and publication

MART_DATABASE_CONF = "probity.database"


def mart_database(spark: SparkSession) -> str:
    """The catalog database the jobs publish into (``probity.database``, default ``probity_mart``).

    When the database does not exist yet it is created under the shared checkpoint folder.
    """
    name = spark.conf.get(MART_DATABASE_CONF, "probity_mart")
    if not spark.catalog.databaseExists(name):
        sinks.ensure_database(spark, name, scratch_path(spark, "warehouse"))
    return name


def run_daily_registry_risk_mart(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.daily_registry_risk_mart(spark, Tables(spark, folder), mart_database(spark), as_of)


def run_monthly_contract_mart(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.monthly_contract_mart(spark, Tables(spark, folder), mart_database(spark), as_of)


def run_registry_key_violations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return registry.registry_key_violations(
        registry.supplier_master(t.pessoa), registry.civil_servants(t.vinculo_servico_publico), registry.supplier_partners(t.pessoa),
        t.fornecedor, jobs.compliance_at(t, as_of))


def run_compliance_change_load(spark: SparkSession, folder: str, antes="2024-05-15 00:00:00", depois=DEFAULT_AS_OF) -> DataFrame:
    """Changes of the compliance indicators from ``antes`` to ``depois``, also added to the history and exported."""
    root = scratch_path(spark, "compliance-changes")
    return jobs.compliance_change_load(spark, Tables(spark, folder), mart_database(spark), f"{root}/changes", f"{root}/export",
                                       antes, depois)


def run_amendment_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.amendment_fact_load(spark, Tables(spark, folder), mart_database(spark), scratch_path(spark, "amendments"))


def run_sanction_periods_mart(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sanction_periods_mart(spark, Tables(spark, folder), mart_database(spark))


def run_item_price_review(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.item_price_review(spark, Tables(spark, folder), mart_database(spark))


def run_person_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.person_snapshot_load(spark, Tables(spark, folder), mart_database(spark))


def run_debarred_parties_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.debarred_parties_load(spark, Tables(spark, folder), mart_database(spark))


def run_company_registry_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.company_registry_load(spark, Tables(spark, folder).receita_linha, mart_database(spark))


def run_registry_partners_load(spark: SparkSession, folder: str) -> DataFrame:
    db = mart_database(spark)
    jobs.company_registry_load(spark, Tables(spark, folder).receita_linha, db)
    return spark.table(f"{db}.dados_receita_socios")


def run_load_log_update(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the person snapshot, then return the load log it stamped."""
    db = mart_database(spark)
    jobs.person_snapshot_load(spark, Tables(spark, folder), db)
    return spark.table(f"{db}.{sinks.publish.LOAD_LOG}")


def run_publish_with_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the supplier profile and the person snapshot together; report both generations."""
    t = Tables(spark, folder)
    db = mart_database(spark)
    marts = {"perfil_fornecedor": registry.supplier_profile(t.fornecedor),
             "pessoa_snapshot": registry.person_snapshot(t.pessoa)}
    sinks.publish_with_backup(spark, db, marts, checks=[sinks.key_check(
        keys={"perfil_fornecedor": ["id_fornecedor"], "pessoa_snapshot": ["id_pessoa"]})])
    parts = []
    for name in marts:
        for generation, table in (("live", f"{db}.{name}"), ("backup", f"{db}.{name}{sinks.publish.BACKUP_SUFFIX}")):
            if spark.catalog.tableExists(table):
                parts.append(spark.table(table).groupBy().count().select(
                    F.lit(name).alias("tabela"), F.lit(generation).alias("geracao"), F.col("count").alias("linhas")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the supplier contracts sorted by supplier id and read the clustered files back."""
    path = scratch_path(spark, "clustered/fornecedor_contrato")
    sinks.write_clustered(_contracts(Tables(spark, folder)), ["id_fornecedor", "id_cntr_contrato"]).parquet(path)
    return spark.read.parquet(path)


def run_supplier_scorecard(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.scorecard(Tables(spark, folder), as_of)


# ---------------------------------------------------------------- streams


def _schema_of(spark: SparkSession, t: Tables, name: str):
    return spark.read.parquet(t.path(name)).schema


def run_registry_ingest_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the registry line files ``receita_linha.parquet`` of ``folder``, one file per batch.

    State and progress go to a new folder under the shared checkpoint folder; the companies loaded
    so far are returned. :func:`probity.streaming.ingest_registry_files` resumes a given checkpoint.
    """
    t = Tables(spark, folder)
    root = scratch_path(spark, "stream/registry")
    return streaming.ingest_registry_files(spark, folder, f"{root}/empresas", f"{root}/rejeitadas",
                                           f"{root}/checkpoint", _schema_of(spark, t, "receita_linha"),
                                           name_glob="receita_linha.parquet")


def run_bids_stream_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bid files ``item_fornecedor.parquet`` of ``folder`` into a purchase summary.

    A fresh state and checkpoint are kept under the shared checkpoint folder.
    """
    t = Tables(spark, folder)
    root = scratch_path(spark, "stream/bids")
    return streaming.stream_purchase_summary(spark, folder, f"{root}/state", f"{root}/checkpoint",
                                             _schema_of(spark, t, "item_fornecedor"),
                                             name_glob="item_fornecedor.parquet")


def run_occurrence_stream_penalty_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream the occurrence files ``ocorrencia.parquet`` of ``folder`` into penalty counts at ``as_of``.

    A fresh state and checkpoint are kept under the shared checkpoint folder.
    """
    t = Tables(spark, folder)
    root = scratch_path(spark, "stream/occurrences")
    return streaming.stream_penalty_counts(spark, folder, t.fornecedor, t.pessoa, f"{root}/state",
                                           f"{root}/checkpoint", _schema_of(spark, t, "ocorrencia"), as_of,
                                           name_glob="ocorrencia.parquet")
