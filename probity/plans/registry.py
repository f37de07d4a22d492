"""Registry marts: supplier master and profile, civil servants, partner pairs, the partner network
and the person snapshot.

Inputs are the registry tables ``pessoa`` (people tied to suppliers), ``fornecedor`` (supplier
registrations), ``vinculo_servico_publico`` (civil-servant postings) and ``comprovante``
(registration certificates). A *principal* is a person whose link code is 1 or 8; a person is
*linked* while ``data_hora_desvinculacao`` is null; the *owner* is ``id_fornecedor_proprietario``.
Supplier ids in the marts are padded tax ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity import codes
from probity.functions import decode_codes, pad_tax_id, zero_pad
from probity.operators import first_per_key, string_aggregate, union_distinct


def _principal(df: DataFrame, prefix: str = "") -> Column:
    return F.col(f"{prefix}tp_vinculo_fornecedor").isin(*codes.PRINCIPAL_LINKS)


def _linked(prefix: str = "") -> Column:
    return F.col(f"{prefix}data_hora_desvinculacao").isNull()


def pad_supplier_tax_ids(pessoa: DataFrame) -> DataFrame:
    """Every person with its tax id padded by kind (11 for persons, 14 for companies, else null)."""
    return pessoa.select("id_pessoa", "tp_pessoa", pad_tax_id("num_cpf_cnpj", "tp_pessoa").alias("id_padded"))


PAD_SUPPLIER_TAX_IDS_SQL = """
SELECT id_pessoa, tp_pessoa,
       CASE WHEN tp_pessoa = 1 THEN CASE WHEN length(num_cpf_cnpj) >= 11 THEN num_cpf_cnpj ELSE lpad(num_cpf_cnpj, 11, '0') END
            WHEN tp_pessoa = 2 THEN CASE WHEN length(num_cpf_cnpj) >= 14 THEN num_cpf_cnpj ELSE lpad(num_cpf_cnpj, 14, '0') END
       END AS id_padded
FROM pessoa
"""


def supplier_master(pessoa: DataFrame) -> DataFrame:
    """One row per distinct company principal, linked or not, with contact, address and active city."""
    p = pessoa.where(_principal(pessoa) & (F.col("tp_pessoa") == 2))
    return p.select(
        "id_pessoa",
        pad_tax_id("num_cpf_cnpj", "tp_pessoa").alias("id_fornecedor"),
        F.col("num_cpf_cnpj").alias("nu_cnpj_cpf"),
        "id_fornecedor_proprietario",
        F.col("nom_nome").alias("no_fornecedor"),
        F.col("num_ddd").alias("ddd"),
        F.col("num_telefone").alias("telefone"),
        F.col("dsc_email").alias("email"),
        "uf",
        F.when(F.col("ind_cidade_ativa") == "S", F.col("dsc_cidade")).alias("cidade"),
        decode_codes("tp_pessoa", codes.PERSON_KIND).alias("tipo_pessoa"),
    ).distinct()


SUPPLIER_MASTER_SQL = """
SELECT DISTINCT id_pessoa,
       CASE WHEN length(num_cpf_cnpj) >= 14 THEN num_cpf_cnpj ELSE lpad(num_cpf_cnpj, 14, '0') END AS id_fornecedor,
       num_cpf_cnpj AS nu_cnpj_cpf, id_fornecedor_proprietario, nom_nome AS no_fornecedor,
       num_ddd AS ddd, num_telefone AS telefone, dsc_email AS email, uf,
       CASE WHEN ind_cidade_ativa = 'S' THEN dsc_cidade END AS cidade,
       'Jurídica' AS tipo_pessoa
FROM pessoa
WHERE tp_vinculo_fornecedor IN (1, 8) AND tp_pessoa = 2
"""


def supplier_profile(fornecedor: DataFrame) -> DataFrame:
    """Every supplier registration with kind and size labels, capital, activity and key dates."""
    return fornecedor.select(
        "id_fornecedor", "id_pessoa", "num_cpf_cnpj",
        decode_codes("tp_fornecedor", codes.SUPPLIER_KIND, codes.NOT_INFORMED).alias("tipo_fornecedor"),
        decode_codes("id_tipo_empresa", codes.COMPANY_SIZE, codes.NOT_INFORMED).alias("porte_empresa"),
        "vl_capital_social", "id_cnae", "dt_cadastramento", "dt_vencimento_credenciamento", "dt_validade_balanco",
    )


SUPPLIER_PROFILE_SQL = """
SELECT id_fornecedor, id_pessoa, num_cpf_cnpj,
       CASE tp_fornecedor WHEN 1 THEN 'Física' WHEN 2 THEN 'Jurídica' ELSE 'Não informado' END AS tipo_fornecedor,
       CASE id_tipo_empresa WHEN 1 THEN 'Micro Empresa' WHEN 3 THEN 'Empresa de Pequeno Porte'
            WHEN 5 THEN 'Demais' ELSE 'Não informado' END AS porte_empresa,
       vl_capital_social, id_cnae, dt_cadastramento, dt_vencimento_credenciamento, dt_validade_balanco
FROM fornecedor
"""


def civil_servants(postings: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Civil servants with a posting, CPF padded to 11 digits; exact repeats collapse.

    With ``keep_origin`` a boolean ``cpf_informado`` column tells whether the published CPF was
    non-empty (an empty CPF pads to eleven zeros and must not match anybody).
    """
    cols = [zero_pad("num_cpf", 11).alias("id_servidor"), F.col("nom_nome").alias("no_servidor"),
            F.col("dsc_lotacao").alias("lotacao"), F.col("dsc_cargo_funcao").alias("cargo"), "dt_consulta"]
    if keep_origin:
        cols.append((F.col("num_cpf") != "").alias("cpf_informado"))
    return postings.where(F.col("dsc_lotacao").isNotNull()).select(*cols).distinct()


CIVIL_SERVANTS_SQL = """
SELECT DISTINCT CASE WHEN length(num_cpf) >= 11 THEN num_cpf ELSE lpad(num_cpf, 11, '0') END AS id_servidor,
       nom_nome AS no_servidor, dsc_lotacao AS lotacao, dsc_cargo_funcao AS cargo, dt_consulta
FROM vinculo_servico_publico
WHERE dsc_lotacao IS NOT NULL
"""


def servant_ids(postings: DataFrame) -> DataFrame:
    """Distinct padded CPFs of civil servants with a posting and a published (non-empty) CPF."""
    return (civil_servants(postings, keep_origin=True).where(F.col("cpf_informado"))
            .select("id_servidor").distinct())


def first_posting_per_servant(postings: DataFrame) -> DataFrame:
    """One posting per CPF ('' included): the earliest consulted one (ties broken by content)."""
    return first_per_key(postings.select("num_cpf", "nom_nome", "dsc_lotacao", "dsc_cargo_funcao", "dt_consulta"),
                         "num_cpf", ["dt_consulta"])


def owned_principals(pessoa: DataFrame) -> DataFrame:
    """Linked principals as distinct (id_fornecedor, no_fornecedor, id_fornecedor_proprietario)."""
    return pessoa.where(_principal(pessoa) & _linked() & F.col("id_fornecedor_proprietario").isNotNull()).select(
        pad_tax_id("num_cpf_cnpj", "tp_pessoa").alias("id_fornecedor"), F.col("nom_nome").alias("no_fornecedor"),
        "id_fornecedor_proprietario").distinct()


def owned_partners(pessoa: DataFrame, include_self: bool = True) -> DataFrame:
    """Linked people as distinct (id_fornecedor_proprietario, tp_vinculo_fornecedor, socio).

    Without ``include_self`` the principals are left out.
    """
    people = pessoa.where(_linked() & F.col("id_fornecedor_proprietario").isNotNull())
    if not include_self:
        people = people.where(~F.coalesce(_principal(people), F.lit(False)))
    return people.select("id_fornecedor_proprietario", "tp_vinculo_fornecedor",
                         pad_tax_id("num_cpf_cnpj", "tp_pessoa").alias("socio")).distinct()


def partner_groups(pessoa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suppliers grouped by the owners that they are principals of, and the partners of each group.

    Suppliers with the same owners have the same partners. So the pairs of
    ``supplier_partners(pessoa, include_self=False)`` are, without their null ids, those of
    ``(id_fornecedor, grupo)`` and ``(grupo, socio)``, which are far fewer rows where an owner has many
    principals. ``grupo`` is the list of owners. Every supplier has a row, also without partners.
    """
    owner = F.col("id_fornecedor_proprietario")
    suppliers = (owned_principals(pessoa).where(F.col("id_fornecedor").isNotNull()).groupBy("id_fornecedor")
                 .agg(F.array_sort(F.collect_set(owner)).alias("grupo")))
    partners = owned_partners(pessoa, include_self=False).where(F.col("socio").isNotNull()).select(owner, "socio").distinct()
    owners = suppliers.select("grupo").distinct().select("grupo", F.explode("grupo").alias("id_fornecedor_proprietario"))
    return suppliers, owners.join(partners, "id_fornecedor_proprietario").select("grupo", "socio").distinct()


def _sid_sql(x: str, k: str) -> str:
    return (f"CASE WHEN {k} = 1 THEN CASE WHEN length({x}) >= 11 THEN {x} ELSE lpad({x}, 11, '0') END "
            f"WHEN {k} = 2 THEN CASE WHEN length({x}) >= 14 THEN {x} ELSE lpad({x}, 14, '0') END END")


SUPPLIER_PARTNERS_SQL = f"""
SELECT DISTINCT {_sid_sql('a.num_cpf_cnpj', 'a.tp_pessoa')} AS id_fornecedor, a.nom_nome AS no_fornecedor,
       a.id_fornecedor_proprietario, b.tp_vinculo_fornecedor,
       {_sid_sql('b.num_cpf_cnpj', 'b.tp_pessoa')} AS socio
FROM pessoa a JOIN pessoa b ON a.id_fornecedor_proprietario = b.id_fornecedor_proprietario
WHERE a.tp_vinculo_fornecedor IN (1, 8) AND a.data_hora_desvinculacao IS NULL
  AND b.data_hora_desvinculacao IS NULL
"""


def servant_partner_detail(pessoa: DataFrame, postings: DataFrame) -> DataFrame:
    """Per supplier with civil servants among its partners: their padded CPFs, sorted, joined by ', '.

    Suppliers with the same owners share one list, which is made once.
    """
    owner = "id_fornecedor_proprietario"
    servants = (owned_partners(pessoa).join(servant_ids(postings), F.col("socio") == F.col("id_servidor"))
                .select(owner, "id_servidor").distinct())
    suppliers = (owned_principals(pessoa).where(F.col("id_fornecedor").isNotNull())
                 .join(servants.select(owner).distinct(), owner, "left_semi")
                 .groupBy("id_fornecedor").agg(F.array_sort(F.collect_set(owner)).alias("grupo")))
    owners = suppliers.select("grupo").distinct().select("grupo", F.explode("grupo").alias(owner))
    lists = string_aggregate(owners.join(servants, owner).select("grupo", "id_servidor"), "grupo", "id_servidor", "servidores")
    return suppliers.join(lists, "grupo").select("id_fornecedor", "servidores")


SERVANT_PARTNER_DETAIL_SQL = f"""
WITH partners AS ({SUPPLIER_PARTNERS_SQL}),
servants AS (
  SELECT DISTINCT CASE WHEN length(num_cpf) >= 11 THEN num_cpf ELSE lpad(num_cpf, 11, '0') END AS id_servidor
  FROM vinculo_servico_publico WHERE dsc_lotacao IS NOT NULL AND num_cpf <> ''
),
m AS (SELECT DISTINCT p.id_fornecedor, s.id_servidor FROM partners p JOIN servants s ON p.socio = s.id_servidor
      WHERE p.id_fornecedor IS NOT NULL)
SELECT id_fornecedor, string_agg(id_servidor, ', ' ORDER BY id_servidor) AS servidores FROM m GROUP BY id_fornecedor
"""


def partner_network(pessoa: DataFrame, fornecedor: DataFrame) -> DataFrame:
    """Nodes of a fixed-depth ownership tree: the distinct union of four node kinds.

    * role: each linked non-principal person, labelled with its role, its parent the owner;
    * ``Fornecedor``: a linked person whose owner is a company supplier, pointing at the linked
      person the supplier is registered as;
    * ``Conjuge``: the linked spouse of a non-principal person whose owner is an individual
      supplier, also if the person is no longer linked;
    * ``Fornecedor do Conjuge``: the linked spouse of any person whose owner is a company supplier.

    A person without a link code counts neither as principal nor as non-principal.

    Columns: ``socio`` (the person's padded id), ``id_socio``, ``no_socio``, ``pai_socio``
    (parent pointer), ``grupo`` (node kind), ``tp_socio`` and ``num_participacao_acionaria``.
    """
    p = pessoa.select("id_pessoa", "tp_pessoa", "num_cpf_cnpj", "nom_nome", "id_fornecedor_proprietario",
                      "tp_vinculo_fornecedor", "data_hora_desvinculacao", "num_participacao_acionaria",
                      "nom_conjuge", "data_hora_desvinculacao_conjuge")
    linked = p.where(_linked())
    non_principal = ~_principal(p)
    sid = pad_tax_id("num_cpf_cnpj", "tp_pessoa")
    owner_text = F.col("id_fornecedor_proprietario").cast("string")
    parent = F.when(F.col("id_fornecedor_proprietario") != F.col("id_pessoa"), owner_text)

    roles = linked.where(non_principal).select(
        sid.alias("socio"), sid.alias("id_socio"), F.col("nom_nome").alias("no_socio"), parent.alias("pai_socio"),
        decode_codes("tp_vinculo_fornecedor", codes.LINK_ROLE, codes.NOT_INFORMED).alias("grupo"),
        F.col("tp_pessoa").alias("tp_socio"), "num_participacao_acionaria")

    # Owner suppliers with the person i they are registered as.
    registered = p.select(F.col("id_pessoa").alias("i_id"), F.col("nom_nome").alias("i_nome"), _linked().alias("i_linked"),
                          F.col("id_fornecedor_proprietario").alias("i_owner"))
    owners = fornecedor.select(F.col("id_fornecedor").alias("owner"), F.col("tp_fornecedor").alias("owner_kind"),
                               F.col("id_pessoa").alias("i_id"))
    with_owner = p.join(owners.join(registered, "i_id"), F.col("id_fornecedor_proprietario") == F.col("owner"))
    company_owner = F.col("owner_kind") == 2
    spouse_linked = F.col("nom_conjuge").isNotNull() & F.col("data_hora_desvinculacao_conjuge").isNull()

    suppliers = with_owner.where(company_owner & _linked() & F.col("i_linked") & (F.col("id_pessoa") != F.col("owner"))).select(
        sid.alias("socio"), F.col("i_id").cast("string").alias("id_socio"), F.col("i_nome").alias("no_socio"),
        F.lit("").alias("pai_socio"), F.lit("Fornecedor").alias("grupo"), F.lit(2).alias("tp_socio"),
        "num_participacao_acionaria")
    spouses = with_owner.where(non_principal & (F.col("owner_kind") == 1) & spouse_linked).select(
        sid.alias("socio"), zero_pad("num_cpf_cnpj", 11).alias("id_socio"), F.col("nom_conjuge").alias("no_socio"),
        F.when(F.col("i_owner") != F.col("id_pessoa"), F.col("i_owner").cast("string")).alias("pai_socio"),
        F.lit("Conjuge").alias("grupo"), F.col("tp_pessoa").alias("tp_socio"), "num_participacao_acionaria")
    spouse_suppliers = with_owner.where(company_owner & spouse_linked & F.col("i_linked")).select(
        sid.alias("socio"), zero_pad("num_cpf_cnpj", 11).alias("id_socio"), F.col("i_nome").alias("no_socio"),
        F.col("i_id").cast("string").alias("pai_socio"), F.lit("Fornecedor do Conjuge").alias("grupo"),
        F.lit(2).alias("tp_socio"), "num_participacao_acionaria")
    out = union_distinct([roles, suppliers, spouses, spouse_suppliers])
    return out.select("socio", "id_socio", "no_socio", "pai_socio", "grupo",
                      F.col("tp_socio").cast("int").alias("tp_socio"), "num_participacao_acionaria")


def person_snapshot(pessoa: DataFrame) -> DataFrame:
    """Distinct copy of all registry people, unlinked included, padded tax id and ids as text."""
    return pessoa.select(
        F.col("id_pessoa").cast("string").alias("id_pessoa"), "nom_nome", "num_ddd", "num_telefone", "dsc_email",
        "tp_pessoa", "dt_sincronizacao_receita", "num_participacao_acionaria", "data_hora_desvinculacao",
        F.col("tp_vinculo_fornecedor").cast("string").alias("tp_vinculo_fornecedor"),
        F.col("id_fornecedor_proprietario").cast("string").alias("id_fornecedor_proprietario"),
        pad_tax_id("num_cpf_cnpj", "tp_pessoa").alias("num_cpf_cnpj"),
    ).distinct()


PERSON_SNAPSHOT_SQL = f"""
SELECT DISTINCT CAST(id_pessoa AS VARCHAR) AS id_pessoa, nom_nome, num_ddd, num_telefone, dsc_email, tp_pessoa,
       dt_sincronizacao_receita, num_participacao_acionaria, data_hora_desvinculacao,
       CAST(tp_vinculo_fornecedor AS VARCHAR) AS tp_vinculo_fornecedor,
       CAST(id_fornecedor_proprietario AS VARCHAR) AS id_fornecedor_proprietario,
       {_sid_sql('num_cpf_cnpj', 'tp_pessoa')} AS num_cpf_cnpj
FROM pessoa
"""


def latest_certificate_per_issuer(certificates: DataFrame) -> DataFrame:
    """Latest certificate validity and certificate count per supplier registration and issuer."""
    return certificates.groupBy("id_fornecedor", "id_emissor_comprovante").agg(
        F.max("dt_validade").alias("dt_validade_max"), F.count(F.lit(1)).alias("n"))


LATEST_CERTIFICATE_PER_ISSUER_SQL = """
SELECT id_fornecedor, id_emissor_comprovante, max(dt_validade) AS dt_validade_max, count(*) AS n
FROM comprovante GROUP BY id_fornecedor, id_emissor_comprovante
"""


def registry_key_violations(master: DataFrame, servants: DataFrame, partners: DataFrame, fornecedor: DataFrame,
                            compliance: DataFrame) -> DataFrame:
    """Every violated key of the registry marts of one run: tabela, regra and the key as text.

    Master rows without a supplier id, civil servants with several postings, partner pairs whose
    owner is not registered, and compliance indicators that a supplier has twice or that have no
    supplier. All are known to occur, so the daily job lists them without stopping for them.
    """
    def rows(frame: DataFrame, table: str, rule: str, key) -> DataFrame:
        return frame.select(F.lit(table).alias("tabela"), F.lit(rule).alias("regra"), key.cast("string").alias("chave"))

    def repeated(frame: DataFrame, *key: str) -> DataFrame:
        return frame.dropna(subset=list(key)).groupBy(*key).count().where("count > 1")

    owner = F.col("id_fornecedor_proprietario")
    orphans = (partners.select(owner.alias("id_fornecedor")).where("id_fornecedor IS NOT NULL").distinct()
               .join(fornecedor.select("id_fornecedor"), "id_fornecedor", "left_anti"))
    no_id = F.col("id_fornecedor").isNull()
    return union_distinct([
        rows(master.where(no_id), "supplier_master", "null_id", F.col("id_pessoa")),
        rows(repeated(servants, "id_servidor"), "civil_servants", "duplicate", F.col("id_servidor")),
        rows(orphans, "supplier_partners", "missing_supplier", F.col("id_fornecedor")),
        rows(repeated(compliance, "id_fornecedor", "ordem"), "daily_registry_risk_mart", "duplicate",
             F.concat_ws("/", "id_fornecedor", "ordem")),
        rows(compliance.where(no_id), "daily_registry_risk_mart", "null_id", F.col("ordem"))])


def registry_key_violations_sql(compliance_sql: str) -> str:
    """The same over the source tables, given SQL of the compliance indicators."""
    return f"""
WITH i AS ({compliance_sql})
SELECT DISTINCT * FROM (
  SELECT 'supplier_master' AS tabela, 'null_id' AS regra, CAST(id_pessoa AS VARCHAR) AS chave
  FROM ({SUPPLIER_MASTER_SQL}) m WHERE id_fornecedor IS NULL
  UNION ALL SELECT 'civil_servants', 'duplicate', id_servidor FROM ({CIVIL_SERVANTS_SQL}) s
  WHERE id_servidor IS NOT NULL GROUP BY id_servidor HAVING count(*) > 1
  UNION ALL SELECT 'supplier_partners', 'missing_supplier', CAST(id_fornecedor_proprietario AS VARCHAR)
  FROM ({SUPPLIER_PARTNERS_SQL}) p WHERE id_fornecedor_proprietario NOT IN (SELECT id_fornecedor FROM fornecedor)
  UNION ALL SELECT 'daily_registry_risk_mart', 'duplicate', id_fornecedor || '/' || ordem FROM i
  WHERE id_fornecedor IS NOT NULL GROUP BY id_fornecedor, ordem HAVING count(*) > 1
  UNION ALL SELECT 'daily_registry_risk_mart', 'null_id', CAST(ordem AS VARCHAR) FROM i WHERE id_fornecedor IS NULL) v
"""
