"""Penalty marts: penalties attached to offenders' tax ids and per-supplier penalty counts.

Sanction occurrences (``ocorrencia``) reach an offender in two ways: through the offender record
carried on the occurrence, or through a supplier registration (``fornecedor``). The counts split
penalties into *in force* (end on or after ``as_of``) and *expired* (end before it); a penalty
without an end date is neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probity import codes
from probity.codes import DEFAULT_AS_OF
from probity.functions import as_of_literal, decode_codes, pad_tax_id
from probity.plans.registry import SUPPLIER_PARTNERS_SQL, owned_partners, owned_principals, supplier_master

PENALTY_COLUMNS = ("id_fornecedor", "origem", "tipo", "dt_inicio", "dt_final", "descricao", "uasg",
                   "orgao_sancionador", "detalhe")


def supplier_penalties(ocorrencia: DataFrame, fornecedor: DataFrame, unfitness_individual_key: str =
                       "id_fornecedor_infrator") -> DataFrame:
    """Penalties of kinds unfitness, impediment and suspension by offender tax id; distinct rows.

    Deleted occurrences are kept and no date test applies. Each occurrence yields up to two rows:

    * from its offender record, the offender's padded id (the raw number for other kinds);
    * from the supplier registration it names, that registration's padded id. For unfitness
      against an individual registration the registration is looked up by
      ``unfitness_individual_key`` (the offender id by default, as the registry publishes it;
      pass ``"id_fornecedor"`` to use the named supplier like the other kinds).
    """
    occ = ocorrencia.where(F.col("id_tp_ocorrencia").isin(*codes.PENALTY_KINDS)).select(
        "id_fornecedor", "id_fornecedor_infrator", "tp_pessoa_infrator", "num_cpf_cnpj_infrator",
        "id_tp_ocorrencia",
        decode_codes("id_tp_ocorrencia", codes.PENALTY_KINDS).alias("tipo"),
        F.col("dt_inicial").alias("dt_inicio"), "dt_final", F.col("dsc_motivo").alias("descricao"),
        F.col("id_orgao_sancionador").alias("uasg"), F.col("nom_unidade").alias("orgao_sancionador"),
        F.col("dsc_detalhe").alias("detalhe"))
    origin = F.lit(codes.PENALTY_ORIGIN).alias("origem")
    detail = ["tipo", "dt_inicio", "dt_final", "descricao", "uasg", "orgao_sancionador", "detalhe"]

    by_record = occ.where(F.col("id_fornecedor_infrator").isNotNull()).select(
        pad_tax_id("num_cpf_cnpj_infrator", "tp_pessoa_infrator", keep_other=True).alias("id_fornecedor"),
        origin, *detail)

    # One equi-join for route (b): each occurrence offers a lookup key per registration kind.
    unfit = F.col("id_tp_ocorrencia") == codes.OCC_UNFITNESS
    keys = F.array(
        F.struct(F.col("id_fornecedor").alias("k"), F.lit(2).alias("kind")),
        F.struct(F.when(unfit, F.col(unfitness_individual_key)).otherwise(F.col("id_fornecedor")).alias("k"),
                 F.lit(1).alias("kind")))
    lookups = occ.select(F.inline(keys), *detail).where(F.col("k").isNotNull())
    regs = fornecedor.where(F.col("tp_fornecedor").isin(1, 2)).select(
        F.col("id_fornecedor").alias("k"), F.col("tp_fornecedor").alias("kind"),
        pad_tax_id("num_cpf_cnpj", "tp_fornecedor").alias("id_fornecedor"))
    by_registration = lookups.join(regs, ["k", "kind"]).select("id_fornecedor", origin, *detail)
    return by_record.unionByName(by_registration).distinct().select(*PENALTY_COLUMNS)


_SID_INFRATOR = ("CASE WHEN tp_pessoa_infrator = 1 THEN CASE WHEN length(num_cpf_cnpj_infrator) >= 11 "
                 "THEN num_cpf_cnpj_infrator ELSE lpad(num_cpf_cnpj_infrator, 11, '0') END "
                 "WHEN tp_pessoa_infrator = 2 THEN CASE WHEN length(num_cpf_cnpj_infrator) >= 14 "
                 "THEN num_cpf_cnpj_infrator ELSE lpad(num_cpf_cnpj_infrator, 14, '0') END "
                 "ELSE num_cpf_cnpj_infrator END")
_SID_F = ("CASE WHEN f.tp_fornecedor = 1 THEN CASE WHEN length(f.num_cpf_cnpj) >= 11 THEN f.num_cpf_cnpj "
          "ELSE lpad(f.num_cpf_cnpj, 11, '0') END ELSE CASE WHEN length(f.num_cpf_cnpj) >= 14 THEN f.num_cpf_cnpj "
          "ELSE lpad(f.num_cpf_cnpj, 14, '0') END END")
_TIPO = "CASE o.id_tp_ocorrencia WHEN 4 THEN 'Inidoneidade' WHEN 5 THEN 'Impeditiva' WHEN 3 THEN 'Suspensão' END"
_DETAIL = ("o.dt_inicial AS dt_inicio, o.dt_final, o.dsc_motivo AS descricao, o.id_orgao_sancionador AS uasg, "
           "o.nom_unidade AS orgao_sancionador, o.dsc_detalhe AS detalhe")

SUPPLIER_PENALTIES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_SID_INFRATOR} AS id_fornecedor, 'SICAF' AS origem, {_TIPO} AS tipo, {_DETAIL}
  FROM ocorrencia o WHERE o.id_tp_ocorrencia IN (3, 4, 5) AND o.id_fornecedor_infrator IS NOT NULL
  UNION ALL
  SELECT {_SID_F} AS id_fornecedor, 'SICAF' AS origem, {_TIPO} AS tipo, {_DETAIL}
  FROM ocorrencia o JOIN fornecedor f
    ON f.id_fornecedor = CASE WHEN o.id_tp_ocorrencia = 4 AND f.tp_fornecedor = 1
                              THEN o.id_fornecedor_infrator ELSE o.id_fornecedor END
  WHERE o.id_tp_ocorrencia IN (3, 4, 5) AND f.tp_fornecedor IN (1, 2)
) t
"""


def penalty_counts_by_id(penalties: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per offender id: penalties in force (``vigente``) and expired (``vencida``) at ``as_of``."""
    at = as_of_literal(as_of)
    return penalties.where(F.col("id_fornecedor").isNotNull()).groupBy("id_fornecedor").agg(
        F.count_if(F.col("dt_final") >= at).alias("vigente"), F.count_if(F.col("dt_final") < at).alias("vencida"))


def supplier_penalty_counts(pessoa: DataFrame, penalties: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per master supplier id: own penalty counts summed over its master rows, zero-filled.

    An id with two master rows counts each penalty twice, as the published mart does. Master rows
    without a tax id give no row.
    """
    master = supplier_master(pessoa).select("id_fornecedor").where(F.col("id_fornecedor").isNotNull())
    counts = penalty_counts_by_id(penalties, as_of)
    return _sum_counts(master.join(counts, "id_fornecedor", "left"), "id_fornecedor")


def partner_penalty_counts(pessoa: DataFrame, penalties: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per supplier: penalty counts of all its partners (itself included), summed over its partner pairs.

    The partners' counts are summed per owner first and reach the suppliers from there, so suppliers
    and partners are never paired.
    """
    owner = "id_fornecedor_proprietario"
    counts = penalty_counts_by_id(penalties, as_of).withColumnRenamed("id_fornecedor", "socio")
    per_owner = (owned_partners(pessoa).join(counts, "socio", "left").groupBy(owner)
                 .agg(F.sum("vigente").alias("vigente"), F.sum("vencida").alias("vencida")))
    suppliers = owned_principals(pessoa).where(F.col("id_fornecedor").isNotNull())
    return _sum_counts(suppliers.join(per_owner, owner), "id_fornecedor")


def _sum_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum(F.coalesce(F.col("vigente"), F.lit(0))).cast("int").alias("qtd_vigente"),
        F.sum(F.coalesce(F.col("vencida"), F.lit(0))).cast("int").alias("qtd_vencida"))


_COUNTS_SQL = f"""
SELECT id_fornecedor, count(*) FILTER (WHERE dt_final >= TIMESTAMP '2024-06-15 00:00:00') AS vigente,
       count(*) FILTER (WHERE dt_final < TIMESTAMP '2024-06-15 00:00:00') AS vencida
FROM ({SUPPLIER_PENALTIES_SQL}) pen WHERE id_fornecedor IS NOT NULL GROUP BY id_fornecedor
"""

SUPPLIER_PENALTY_COUNTS_SQL = f"""
WITH master AS (
  SELECT DISTINCT id_pessoa,
         CASE WHEN length(num_cpf_cnpj) >= 14 THEN num_cpf_cnpj ELSE lpad(num_cpf_cnpj, 14, '0') END AS id_fornecedor,
         num_cpf_cnpj, id_fornecedor_proprietario, nom_nome, num_ddd, num_telefone, dsc_email, uf,
         CASE WHEN ind_cidade_ativa = 'S' THEN dsc_cidade END AS cidade
  FROM pessoa WHERE tp_vinculo_fornecedor IN (1, 8) AND tp_pessoa = 2
), c AS ({_COUNTS_SQL})
SELECT m.id_fornecedor, CAST(sum(coalesce(c.vigente, 0)) AS INTEGER) AS qtd_vigente,
       CAST(sum(coalesce(c.vencida, 0)) AS INTEGER) AS qtd_vencida
FROM master m LEFT JOIN c ON m.id_fornecedor = c.id_fornecedor
WHERE m.id_fornecedor IS NOT NULL
GROUP BY m.id_fornecedor
"""


PARTNER_PENALTY_COUNTS_SQL = f"""
WITH p AS ({SUPPLIER_PARTNERS_SQL}), c AS ({_COUNTS_SQL})
SELECT p.id_fornecedor, CAST(sum(coalesce(c.vigente, 0)) AS INTEGER) AS qtd_vigente,
       CAST(sum(coalesce(c.vencida, 0)) AS INTEGER) AS qtd_vencida
FROM p LEFT JOIN c ON p.socio = c.id_fornecedor
WHERE p.id_fornecedor IS NOT NULL
GROUP BY p.id_fornecedor
"""
