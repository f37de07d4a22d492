"""Contract marts from the contract warehouse: contracts with their effective end, contract
history, extension ratio, amendment totals, the amendment fact and source key checks.

``contrato`` holds contracts and ``termo_aditivo`` their amendments. Amendment types 2, 5, 7 and
8 extend a contract's term; amendments that point to a missing contract are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity import codes
from probity.codes import DEFAULT_AS_OF
from probity.functions import as_of_literal, decode_codes, ratio_text, remove_nul
from probity.operators import as_indicator, attach_labels, union_all

_EXT_TYPES = ", ".join(map(str, codes.EXTENSION_AMENDMENT_TYPES))


def latest_extension(termo_aditivo: DataFrame) -> DataFrame:
    """Per contract, the latest end date among its term-extension amendments."""
    return (termo_aditivo.where(F.col("id_tmad_tp_termo_aditivo").isin(*codes.EXTENSION_AMENDMENT_TYPES))
            .groupBy("id_cntr_contrato").agg(F.max("dt_tmad_fim_vigencia").alias("fim_extensao")))


def _with_effective_end(contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Contracts with ``fim_extensao`` and ``fim_efetivo`` on the same row, so contracts are read once."""
    joined = contrato.join(latest_extension(termo_aditivo), "id_cntr_contrato", "left")
    a, b, c = F.col("fim_extensao"), F.col("dt_cntr_fim_vig_cont"), F.col("dt_cntr_fim_vig_ult_cont")
    take_a = F.coalesce((a > b) | (a > c), F.lit(False))
    take_b = F.coalesce(b > c, F.lit(False))
    return joined.withColumn("fim_efetivo", F.when(take_a, a).when(take_b, b).otherwise(c))


def effective_contract_end(contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Per contract: latest extension end A, original end B, last recorded end C and the effective end.

    The effective end is A if ``A > B or A > C``, else B if ``B > C``, else C -- a comparison with
    null is false, so the result can be C even when C is null. This is not ``greatest``.
    """
    return _with_effective_end(contrato, termo_aditivo).select(
        "id_cntr_contrato", "fim_extensao", F.col("dt_cntr_fim_vig_cont").alias("fim_original"),
        F.col("dt_cntr_fim_vig_ult_cont").alias("fim_ultimo"), "fim_efetivo")


EFFECTIVE_CONTRACT_END_SQL = f"""
SELECT c.id_cntr_contrato, a.fim_extensao, c.dt_cntr_fim_vig_cont AS fim_original,
       c.dt_cntr_fim_vig_ult_cont AS fim_ultimo,
       CASE WHEN a.fim_extensao > c.dt_cntr_fim_vig_cont OR a.fim_extensao > c.dt_cntr_fim_vig_ult_cont
            THEN a.fim_extensao
            WHEN c.dt_cntr_fim_vig_cont > c.dt_cntr_fim_vig_ult_cont THEN c.dt_cntr_fim_vig_cont
            ELSE c.dt_cntr_fim_vig_ult_cont END AS fim_efetivo
FROM contrato c
LEFT JOIN (SELECT id_cntr_contrato, max(dt_tmad_fim_vigencia) AS fim_extensao FROM termo_aditivo
           WHERE id_tmad_tp_termo_aditivo IN ({_EXT_TYPES}) GROUP BY id_cntr_contrato) a
  ON a.id_cntr_contrato = c.id_cntr_contrato
"""


def supplier_contracts(contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Contracts with supplier, unit and modality, the effective end, and object text without NULs."""
    return _with_effective_end(contrato, termo_aditivo).select(
        "id_cntr_contrato", "id_cmpr_compra",
        F.col("id_frnd_fornecedor").alias("id_fornecedor"), F.col("no_frnd_fornecedor").alias("no_fornecedor"),
        F.col("id_undd_unid_participante").alias("id_unidade"), F.col("no_undd_unidade").alias("no_unidade"),
        F.col("id_cmpr_modalidade_compra").alias("id_modalidade"),
        F.col("vl_cntr_inicial_contrato").alias("vl_inicial"), F.col("vl_cntr_final_contrato").alias("vl_final"),
        F.col("ch_cntr_ident_contrato_edit").alias("ch_contrato_edit"),
        remove_nul("ds_cntr_obj_cont").alias("ds_objeto"),
        F.col("dt_cntr_ass_cont").alias("dt_assinatura"), F.col("dt_cntr_ini_vig_cont").alias("dt_inicio_vigencia"),
        F.col("fim_efetivo").alias("dt_fim_vigencia"))


SUPPLIER_CONTRACTS_SQL = f"""
SELECT c.id_cntr_contrato, c.id_cmpr_compra, c.id_frnd_fornecedor AS id_fornecedor,
       c.no_frnd_fornecedor AS no_fornecedor, c.id_undd_unid_participante AS id_unidade,
       c.no_undd_unidade AS no_unidade, c.id_cmpr_modalidade_compra AS id_modalidade,
       c.vl_cntr_inicial_contrato AS vl_inicial, c.vl_cntr_final_contrato AS vl_final,
       c.ch_cntr_ident_contrato_edit AS ch_contrato_edit, replace(c.ds_cntr_obj_cont, chr(0), '') AS ds_objeto,
       c.dt_cntr_ass_cont AS dt_assinatura, c.dt_cntr_ini_vig_cont AS dt_inicio_vigencia,
       e.fim_efetivo AS dt_fim_vigencia
FROM contrato c JOIN ({EFFECTIVE_CONTRACT_END_SQL}) e ON e.id_cntr_contrato = c.id_cntr_contrato
"""


def _contract_history(contracts: DataFrame, ordinal: int, active: bool, as_of) -> DataFrame:
    at = as_of_literal(as_of)
    cond = (F.col("dt_fim_vigencia") >= at) if active else (F.col("dt_fim_vigencia") < at)
    counts = (contracts.where(F.col("id_fornecedor").isNotNull() & cond)
              .groupBy("id_fornecedor").agg(F.count_distinct("id_cntr_contrato").alias("n")))
    return as_indicator(counts, ordinal, F.col("n").cast("string"))


def active_contracts(contracts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """History ordinal 5: distinct contracts per supplier whose effective end is on or after ``as_of``."""
    return _contract_history(contracts, codes.HIST_ACTIVE_CONTRACTS, True, as_of)


def expired_contracts(contracts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """History ordinal 6: distinct contracts per supplier whose effective end is before ``as_of``."""
    return _contract_history(contracts, codes.HIST_EXPIRED_CONTRACTS, False, as_of)


def _history_sql(ordinal: int, op: str) -> str:
    return f"""
SELECT id_fornecedor, {ordinal} AS ordem, CAST(count(DISTINCT id_cntr_contrato) AS VARCHAR) AS valor, 1 AS status
FROM ({SUPPLIER_CONTRACTS_SQL}) sc
WHERE id_fornecedor IS NOT NULL AND dt_fim_vigencia {op} TIMESTAMP '2024-06-15 00:00:00'
GROUP BY id_fornecedor
"""


ACTIVE_CONTRACTS_SQL = _history_sql(5, ">=")
EXPIRED_CONTRACTS_SQL = _history_sql(6, "<")


def extended_contract_ratio(contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Behaviour ordinal 3: text 'contracts with a term extension / all contracts' per supplier."""
    extended = (termo_aditivo.where(F.col("id_tmad_tp_termo_aditivo").isin(*codes.EXTENSION_AMENDMENT_TYPES))
                .select("id_cntr_contrato").distinct().withColumn("ext", F.lit(True)))
    per_contract = (contrato.where(F.col("id_frnd_fornecedor").isNotNull())
                    .select("id_cntr_contrato", "id_frnd_fornecedor")
                    .join(extended, "id_cntr_contrato", "left"))
    counts = per_contract.groupBy("id_frnd_fornecedor").agg(
        F.count_distinct("id_cntr_contrato").alias("n"),
        F.count_distinct(F.when(F.col("ext"), F.col("id_cntr_contrato"))).alias("e"))
    return as_indicator(counts, codes.BEH_EXTENDED_CONTRACTS, ratio_text("e", "n"), id_col="id_frnd_fornecedor")


EXTENDED_CONTRACT_RATIO_SQL = f"""
SELECT c.id_frnd_fornecedor AS id_fornecedor, 3 AS ordem,
       CAST(count(DISTINCT CASE WHEN x.id_cntr_contrato IS NOT NULL THEN c.id_cntr_contrato END) AS VARCHAR)
       || ' / ' || CAST(count(DISTINCT c.id_cntr_contrato) AS VARCHAR) AS valor, 1 AS status
FROM contrato c
LEFT JOIN (SELECT DISTINCT id_cntr_contrato FROM termo_aditivo WHERE id_tmad_tp_termo_aditivo IN ({_EXT_TYPES})) x
  ON x.id_cntr_contrato = c.id_cntr_contrato
WHERE c.id_frnd_fornecedor IS NOT NULL
GROUP BY c.id_frnd_fornecedor
"""


def contract_amendment_totals(contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Per contract: amendment count, total increase and total reduction (0 when none)."""
    sums = termo_aditivo.groupBy("id_cntr_contrato").agg(
        F.sum("qt_tmad_termos_aditivos").alias("aditivos"), F.sum("vl_tmad_acrescimo").alias("acrescimo"),
        F.sum("vl_tmad_supressao").alias("supressao"))
    zero = F.lit(0).cast("decimal(28,2)")
    return contrato.select("id_cntr_contrato").join(sums, "id_cntr_contrato", "left").select(
        "id_cntr_contrato", F.coalesce(F.col("aditivos"), F.lit(0)).cast("bigint").alias("aditivos"),
        F.coalesce(F.col("acrescimo"), zero).cast("decimal(28,2)").alias("acrescimo"),
        F.coalesce(F.col("supressao"), zero).cast("decimal(28,2)").alias("supressao"))


CONTRACT_AMENDMENT_TOTALS_SQL = """
SELECT c.id_cntr_contrato, CAST(coalesce(sum(t.qt_tmad_termos_aditivos), 0) AS BIGINT) AS aditivos,
       CAST(coalesce(sum(t.vl_tmad_acrescimo), 0) AS DECIMAL(28,2)) AS acrescimo,
       CAST(coalesce(sum(t.vl_tmad_supressao), 0) AS DECIMAL(28,2)) AS supressao
FROM contrato c LEFT JOIN termo_aditivo t ON t.id_cntr_contrato = c.id_cntr_contrato
GROUP BY c.id_cntr_contrato
"""


def source_key_violations(bids: DataFrame, contrato: DataFrame, termo_aditivo: DataFrame) -> DataFrame:
    """Primary, not-null and foreign-key violations of the contract sources, one row per key."""
    dup = (bids.groupBy("id_itfn_item_fornecedor").count().where(F.col("count") > 1)
           .select(F.lit("item_fornecedor").alias("tabela"), F.lit("duplicate").alias("regra"),
                   F.col("id_itfn_item_fornecedor").cast("string").alias("chave")))
    null_supplier = contrato.where(F.col("id_frnd_fornecedor").isNull()).select(
        F.lit("contrato").alias("tabela"), F.lit("null_supplier").alias("regra"),
        F.col("id_cntr_contrato").cast("string").alias("chave"))
    orphan = (termo_aditivo.join(contrato.select("id_cntr_contrato"), "id_cntr_contrato", "left_anti")
              .select(F.lit("termo_aditivo").alias("tabela"), F.lit("missing_contract").alias("regra"),
                      F.col("id_tmad_termo_aditivo").cast("string").alias("chave")))
    return union_all([dup, null_supplier, orphan]).distinct()


KEY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'item_fornecedor' AS tabela, 'duplicate' AS regra, CAST(id_itfn_item_fornecedor AS VARCHAR) AS chave
  FROM item_fornecedor GROUP BY id_itfn_item_fornecedor HAVING count(*) > 1
  UNION ALL
  SELECT 'contrato', 'null_supplier', CAST(id_cntr_contrato AS VARCHAR) FROM contrato WHERE id_frnd_fornecedor IS NULL
  UNION ALL
  SELECT 'termo_aditivo', 'missing_contract', CAST(t.id_tmad_termo_aditivo AS VARCHAR) FROM termo_aditivo t
  WHERE NOT EXISTS (SELECT 1 FROM contrato c WHERE c.id_cntr_contrato = t.id_cntr_contrato)
) v
"""


# Columns of the amendment fact; amendment keys and numbers are null where the source does not give them.
AMENDMENT_COLUMNS = (
    "ch_tmad_termo_adit_edit", "id_tmad_termo_aditivo", "nr_tmad_ident_termo_adit", "id_cntr_contrato",
    "ch_cntr_ident_contrato_edit", "nr_cntr_ident_contrato", "id_undd_orgao_sup", "ds_undd_orgao_sup",
    "id_undd_unid_resp_cont", "nome_unid_resp_cont", "esfera", "poder", "tipo_administracao", "ds_lcal_uf",
    "id_lcal_municipio_unidade", "ds_lcal_municipio", "ds_cntr_obj_cont", "ds_cntr_sit_atual_contrato",
    "id_frnd_fornecedor_compra_contrato", "no_frnd_fornecedor_contrato", "ds_cmpr_modalidade_compra", "tipo_contrato",
    "ds_tmad_obj_termo_adit", "ds_tmad_tp_termo_aditivo", "ds_tmad_tp_valor_termo", "dt_tmad_publ_termo",
    "dt_tmad_ini_vigencia", "dt_tmad_fim_vigencia", "qtd_termos_aditivos", "valor_acrescimo", "valor_supressao")


def described_amendments(termo_aditivo: DataFrame, contrato: DataFrame, management: DataFrame, labels: DataFrame) -> DataFrame:
    """Every amendment with the attributes of its contract, unit, agency, place and days, and its summed measures.

    ``falta`` names the first thing that an amendment lacks: its contract, the contract's management
    data, or a member of a dimension (publication, start and end must be days that the warehouse
    knows); it is null for the rows of the amendment fact.
    """
    def given(frame: DataFrame, name: str) -> Column:
        return (F.col(name) if name in frame.columns else F.lit(None)).cast("string").alias(name)

    attributes = ["id_cntr_contrato", "id_tmad_tp_termo_aditivo", "id_tmad_tp_valor_termo", "dt_tmad_publ_termo",
                  "dt_tmad_ini_vigencia", "dt_tmad_fim_vigencia", "ds_tmad_obj_termo_adit",
                  given(termo_aditivo, "ch_tmad_termo_adit_edit"), given(termo_aditivo, "nr_tmad_ident_termo_adit")]
    amendments = termo_aditivo.groupBy("id_tmad_termo_aditivo").agg(
        F.sum("qt_tmad_termos_aditivos").cast("bigint").alias("qtd_termos_aditivos"),
        F.sum("vl_tmad_acrescimo").alias("valor_acrescimo"), F.sum("vl_tmad_supressao").alias("valor_supressao"),
        F.max(F.struct(*attributes)).alias("t")).select("*", "t.*").drop("t")
    managed = management.select("id_cntr_contrato", "id_undd_unid_resp_cont", "id_undd_esfera", "id_undd_poder", "id_undd_tp_adm",
                                "id_lcal_municipio", "id_cntr_sit_atual_contrato", F.lit(True).alias("gerido"))
    known = contrato.select("id_cntr_contrato", "ch_cntr_ident_contrato_edit", given(contrato, "nr_cntr_ident_contrato"),
                            "ds_cntr_obj_cont", "id_frnd_fornecedor", "no_frnd_fornecedor", "id_cmpr_modalidade_compra",
                            "id_cntr_tipo_contrato", F.lit(True).alias("conhecido"))
    day = lambda c: F.date_format(c, "yyyyMMdd").cast("bigint")
    roles = {
        "unidade": (F.col("id_undd_unid_resp_cont"), "id_undd_unidade"),
        "orgao": (F.col("unidade.above"), "id_undd_orgao_sup"),
        "administracao": (F.col("id_undd_tp_adm"), "id_undd_tp_adm"),
        "municipio": (F.col("id_lcal_municipio"), "id_lcal_municipio"),
        "uf": (F.col("municipio.above"), "id_lcal_uf"),
        "situacao": (F.col("id_cntr_sit_atual_contrato"), "id_cntr_sit_atual_contrato"),
        "modalidade": (F.col("id_cmpr_modalidade_compra"), "id_cmpr_modalidade_compra"),
        "tipo_termo": (F.col("id_tmad_tp_termo_aditivo"), "id_tmad_tp_termo_aditivo"),
        "tipo_valor": (F.col("id_tmad_tp_valor_termo"), "id_tmad_tp_valor_termo"),
        "publicacao": (day("dt_tmad_publ_termo"), "id_dt_data"),
        "inicio": (day("dt_tmad_ini_vigencia"), "id_dt_data"),
        "fim": (day("dt_tmad_fim_vigencia"), "id_dt_data"),
    }
    joined = attach_labels(amendments.join(known, "id_cntr_contrato", "left").join(managed, "id_cntr_contrato", "left"), labels, roles)
    lacking = F.coalesce(F.when(F.col("conhecido").isNull(), F.lit("contrato")), F.when(F.col("gerido").isNull(), F.lit("contrato_gestao")),
                         *[F.when(F.col(role).isNull(), F.lit(role)) for role in roles])
    named = {"ds_undd_orgao_sup": "orgao", "nome_unid_resp_cont": "unidade", "tipo_administracao": "administracao", "ds_lcal_uf": "uf",
             "ds_lcal_municipio": "municipio", "ds_cntr_sit_atual_contrato": "situacao", "ds_cmpr_modalidade_compra": "modalidade",
             "ds_tmad_tp_termo_aditivo": "tipo_termo", "ds_tmad_tp_valor_termo": "tipo_valor"}
    return joined.withColumns({
        "falta": lacking, **{column: F.col(f"{role}.name") for column, role in named.items()},
        "id_undd_orgao_sup": F.col("unidade.above"), "id_lcal_municipio_unidade": F.col("id_lcal_municipio"),
        "id_frnd_fornecedor_compra_contrato": F.col("id_frnd_fornecedor"), "no_frnd_fornecedor_contrato": F.col("no_frnd_fornecedor"),
        "ds_cntr_obj_cont": remove_nul("ds_cntr_obj_cont"),
        "esfera": decode_codes("id_undd_esfera", codes.GOVERNMENT_SPHERE, codes.NOT_INFORMED_TITLE),
        "poder": decode_codes("id_undd_poder", codes.GOVERNMENT_BRANCH, codes.NOT_INFORMED_TITLE),
        "tipo_contrato": decode_codes("id_cntr_tipo_contrato", codes.CONTRACT_TYPE, codes.NOT_INFORMED_TITLE),
    }).select(*AMENDMENT_COLUMNS, "falta")


def _dimension_sql(alias: str, domain: str, code: str) -> str:
    return f"JOIN rotulo {alias} ON {alias}.no_dominio = '{domain}' AND {alias}.cd_rotulo = {code}\n"


def _case_sql(code: str, names: dict[int, str]) -> str:
    return f"CASE {code} " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in names.items()) + " ELSE 'Não Informado' END"


AMENDMENT_FACT_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS ch_tmad_termo_adit_edit, t.id_tmad_termo_aditivo, CAST(NULL AS VARCHAR) AS nr_tmad_ident_termo_adit,
       t.id_cntr_contrato, c.ch_cntr_ident_contrato_edit, CAST(NULL AS VARCHAR) AS nr_cntr_ident_contrato,
       u.cd_superior AS id_undd_orgao_sup, o.ds_rotulo AS ds_undd_orgao_sup, g.id_undd_unid_resp_cont, u.ds_rotulo AS nome_unid_resp_cont,
       {_case_sql('g.id_undd_esfera', codes.GOVERNMENT_SPHERE)} AS esfera, {_case_sql('g.id_undd_poder', codes.GOVERNMENT_BRANCH)} AS poder,
       a.ds_rotulo AS tipo_administracao, uf.ds_rotulo AS ds_lcal_uf, g.id_lcal_municipio AS id_lcal_municipio_unidade,
       m.ds_rotulo AS ds_lcal_municipio, replace(c.ds_cntr_obj_cont, chr(0), '') AS ds_cntr_obj_cont,
       s.ds_rotulo AS ds_cntr_sit_atual_contrato, c.id_frnd_fornecedor AS id_frnd_fornecedor_compra_contrato,
       c.no_frnd_fornecedor AS no_frnd_fornecedor_contrato, mo.ds_rotulo AS ds_cmpr_modalidade_compra,
       {_case_sql('c.id_cntr_tipo_contrato', codes.CONTRACT_TYPE)} AS tipo_contrato, t.ds_tmad_obj_termo_adit,
       tt.ds_rotulo AS ds_tmad_tp_termo_aditivo, tv.ds_rotulo AS ds_tmad_tp_valor_termo,
       t.dt_tmad_publ_termo, t.dt_tmad_ini_vigencia, t.dt_tmad_fim_vigencia,
       CAST(t.qt_tmad_termos_aditivos AS BIGINT) AS qtd_termos_aditivos, t.vl_tmad_acrescimo AS valor_acrescimo,
       t.vl_tmad_supressao AS valor_supressao
FROM termo_aditivo t JOIN contrato c ON c.id_cntr_contrato = t.id_cntr_contrato
JOIN contrato_gestao g ON g.id_cntr_contrato = t.id_cntr_contrato
""" + "".join(_dimension_sql(*role) for role in [
    ("u", "id_undd_unidade", "g.id_undd_unid_resp_cont"), ("o", "id_undd_orgao_sup", "u.cd_superior"),
    ("a", "id_undd_tp_adm", "g.id_undd_tp_adm"), ("m", "id_lcal_municipio", "g.id_lcal_municipio"), ("uf", "id_lcal_uf", "m.cd_superior"),
    ("s", "id_cntr_sit_atual_contrato", "g.id_cntr_sit_atual_contrato"), ("mo", "id_cmpr_modalidade_compra", "c.id_cmpr_modalidade_compra"),
    ("tt", "id_tmad_tp_termo_aditivo", "t.id_tmad_tp_termo_aditivo"), ("tv", "id_tmad_tp_valor_termo", "t.id_tmad_tp_valor_termo"),
    *[(d, "id_dt_data", f"CAST(strftime(t.{c}, '%Y%m%d') AS BIGINT)")
      for d, c in (("d1", "dt_tmad_publ_termo"), ("d2", "dt_tmad_ini_vigencia"), ("d3", "dt_tmad_fim_vigencia"))]])


def contract_items(items: DataFrame, item_keys: DataFrame, purchase_items: DataFrame, classifications: DataFrame,
                   contrato: DataFrame) -> DataFrame:
    """Items of known contracts with edit key, description and a material-or-service label.

    ``items(id_itct_item_contrato, id_cntr_contrato, id_itcp_item_compra, id_itcp_tp_cod_mat_serv,
    qt_itct_itens_contrato, qt_itct_contratada, vl_itct_contratado)`` is the contract-item fact;
    ``item_keys(id_itct_item_contrato, ch_itct_item_contrato_edit)``, ``purchase_items
    (id_itcp_item_compra, ds_itcp_item_compra)`` and ``classifications(id_itcp_tp_cod_mat_serv,
    id_itcp_tp_material_servico)`` are its dimensions. Inner joins throughout: an item whose
    contract or dimension row is missing is left out. The whole table is processed in one plan;
    there are no key bands.

    Every side grows with the warehouse, so all joins are sort-merge joins. Columns of ids shrink so
    much when compressed that millions of them would pass for a small table, and be gathered in the
    driver to be broadcast.
    """
    joined = (items.join(contrato.select("id_cntr_contrato").hint("merge"), "id_cntr_contrato")
              .join(item_keys.hint("merge"), "id_itct_item_contrato")
              .join(purchase_items.hint("merge"), "id_itcp_item_compra")
              .join(classifications.hint("merge"), "id_itcp_tp_cod_mat_serv"))
    return joined.select(
        "id_cntr_contrato", "id_itct_item_contrato", "id_itcp_item_compra",
        F.col("ch_itct_item_contrato_edit").alias("ch_item_contrato_edit"),
        F.col("ds_itcp_item_compra").alias("no_item_contrato"),
        "id_itcp_tp_cod_mat_serv",
        decode_codes("id_itcp_tp_material_servico", codes.MATERIAL_SERVICE, codes.NOT_INFORMED)
        .alias("no_tp_material_servico"),
        "qt_itct_itens_contrato", "qt_itct_contratada", "vl_itct_contratado")
