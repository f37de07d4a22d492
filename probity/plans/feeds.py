"""Feed loads: landed public lists and registries turned into typed tables.

Each load takes the landed rows as a DataFrame (the readers in :mod:`probity.sources` produce
them from files) and returns the typed table; loads that can reject input return the accepted
rows and offer the rejects separately. None of them shuffles except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probity import codes
from probity.functions import (
    blank_to_int,
    canonical_label,
    is_blank_or_digits,
    parse_date_or_null,
    remove_nul,
    scrub_text,
    slice_strip,
    split_tax_id,
    strip_tax_id,
)
from probity.operators import first_per_key, profile_widths, union_aligned, union_all

# ---------------------------------------------------------------- debarment list


def debarred_parties(landed: DataFrame) -> DataFrame:
    """The landed debarment list as typed rows: cleaned document, parsed dates; repeats kept."""
    return landed.select(
        strip_tax_id("cpf_ou_cnpj_do_sancionado").alias("documento"),
        "tipo_de_pessoa",
        F.col("nome_informado_pelo_orgao_sancionador").alias("nome"),
        "tipo_sancao",
        parse_date_or_null("data_inicio_sancao").alias("data_inicio"),
        parse_date_or_null("data_final_sancao").alias("data_final"),
        parse_date_or_null("data_publicacao").alias("data_publicacao"),
        "orgao_sancionador",
        F.col("uf_orgao_sancionador").alias("uf"),
        "numero_do_processo",
        "fundamentacao_legal",
    )


_DMY_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            "THEN try_strptime({c}, '%d/%m/%Y')::DATE END")

DEBARRED_PARTIES_SQL = f"""
SELECT replace(replace(replace(cpf_ou_cnpj_do_sancionado, '.', ''), '-', ''), '/', '') AS documento,
       tipo_de_pessoa, nome_informado_pelo_orgao_sancionador AS nome, tipo_sancao,
       {_DMY_SQL.format(c='data_inicio_sancao')} AS data_inicio,
       {_DMY_SQL.format(c='data_final_sancao')} AS data_final,
       {_DMY_SQL.format(c='data_publicacao')} AS data_publicacao,
       orgao_sancionador, uf_orgao_sancionador AS uf, numero_do_processo, fundamentacao_legal
FROM sancao_ceis
"""


def split_sanctioned_tax_id(landed: DataFrame) -> DataFrame:
    """The debarment list's document split into CPF or CNPJ by the published mask; repeats kept."""
    cpf, cnpj = split_tax_id("cpf_ou_cnpj_do_sancionado", by="mask")
    return landed.select(cpf.alias("cpf"), cnpj.alias("cnpj"),
                         F.col("nome_informado_pelo_orgao_sancionador").alias("nome"))


SPLIT_SANCTIONED_TAX_ID_SQL = """
WITH d AS (
  SELECT cpf_ou_cnpj_do_sancionado AS x,
         replace(replace(replace(cpf_ou_cnpj_do_sancionado, '.', ''), '-', ''), '/', '') AS digits,
         coalesce(regexp_full_match(cpf_ou_cnpj_do_sancionado, '[0-9]{2}\\.[0-9]{3}\\.[0-9]{3}/[0-9]{4}-[0-9]{2}')
                  OR regexp_full_match(cpf_ou_cnpj_do_sancionado, '[0-9]{14}'), false) AS is_cnpj,
         nome_informado_pelo_orgao_sancionador AS nome
  FROM sancao_ceis)
SELECT CASE WHEN is_cnpj THEN '' ELSE digits END AS cpf, CASE WHEN is_cnpj THEN digits ELSE '' END AS cnpj, nome
FROM d
"""


def distinct_sanction_rows(landed: DataFrame) -> DataFrame:
    """Whole-row de-duplication of the landed list; values untouched, nulls equal to nulls."""
    return landed.distinct()


DISTINCT_SANCTION_ROWS_SQL = "SELECT DISTINCT * FROM sancao_ceis"


def sanction_list_widths(landed: DataFrame) -> DataFrame:
    """Longest value of each text column of the landed list, to size the target columns."""
    return profile_widths(landed)


PROFILE_WIDTHS_SQL = """
SELECT * FROM (
  SELECT 'cpf_ou_cnpj_do_sancionado' AS coluna, CAST(max(length(cpf_ou_cnpj_do_sancionado)) AS INTEGER) AS max_len FROM sancao_ceis
  UNION ALL SELECT 'tipo_de_pessoa', CAST(max(length(tipo_de_pessoa)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'nome_informado_pelo_orgao_sancionador', CAST(max(length(nome_informado_pelo_orgao_sancionador)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'razao_social_cadastro_receita', CAST(max(length(razao_social_cadastro_receita)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'numero_do_processo', CAST(max(length(numero_do_processo)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'tipo_sancao', CAST(max(length(tipo_sancao)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'data_inicio_sancao', CAST(max(length(data_inicio_sancao)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'data_final_sancao', CAST(max(length(data_final_sancao)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'orgao_sancionador', CAST(max(length(orgao_sancionador)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'uf_orgao_sancionador', CAST(max(length(uf_orgao_sancionador)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'data_publicacao', CAST(max(length(data_publicacao)) AS INTEGER) FROM sancao_ceis
  UNION ALL SELECT 'fundamentacao_legal', CAST(max(length(fundamentacao_legal)) AS INTEGER) FROM sancao_ceis
) w
"""

# ---------------------------------------------------------------- fixed-width company registry

COMPANY_COLUMNS = ("cnpj", "matriz_filial", "razao_social", "nome_fantasia", "situacao", "data_situacao",
                   "data_inicio_atividade", "cnae", "logradouro", "numero", "bairro", "cep", "uf", "municipio", "email")
COMPANY_INT_FIELDS = ("matriz_filial", "situacao", "cnae")
PARTNER_COLUMNS = ("cnpj", "id_socio", "nome_socio", "cnpj_cpf_socio", "cod_qualificacao", "percentual",
                   "data_entrada", "nome_pais")
PARTNER_INT_FIELDS = ("id_socio", "cod_qualificacao", "percentual")


def _record_type(line: str = "linha") -> Column:
    return F.substring(F.col(line), 1, 1)


def _fields(layout: dict, names, line: str = "linha") -> dict[str, Column]:
    out = {}
    for name in names:
        start, end = layout[name]
        blank = ("S/N",) if name == "numero" else ()
        out[name] = slice_strip(F.col(line), start, end, blank)
    return out


def company_reject_reason(line: str = "linha") -> Column:
    """Why a type-1 line is refused (null when it is accepted)."""
    f = _fields(codes.COMPANY_LAYOUT, ("email", *COMPANY_INT_FIELDS), line)
    bad_int = F.lit(False)
    for name in COMPANY_INT_FIELDS:
        bad_int = bad_int | ~is_blank_or_digits(f[name])
    return (F.when(F.length(line) < codes.COMPANY_MIN_LENGTH, F.lit("short_line"))
            .when(F.length(f["email"]) > codes.COMPANY_EMAIL_WIDTH, F.lit("email_too_long"))
            .when(bad_int, F.lit("not_a_number")))


def partner_reject_reason(line: str = "linha") -> Column:
    """Why a type-2 line is refused (null when it is accepted)."""
    f = _fields(codes.PARTNER_LAYOUT, ("nome_socio", *PARTNER_INT_FIELDS), line)
    bad_int = F.lit(False)
    for name in PARTNER_INT_FIELDS:
        bad_int = bad_int | ~is_blank_or_digits(f[name])
    return (F.when(F.length(f["nome_socio"]) > codes.PARTNER_NAME_WIDTH, F.lit("name_too_long"))
            .when(bad_int, F.lit("not_a_number")))


def _parse(lines: DataFrame, record: str, layout: dict, columns, int_fields, reason: Column,
           keep: tuple[str, ...] = ()) -> DataFrame:
    f = _fields(layout, columns)
    typed = [(blank_to_int(f[c]) if c in int_fields else f[c]).alias(c) for c in columns]
    return (lines.where(_record_type() == record).withColumn("_reject", reason)
            .where(F.col("_reject").isNull()).select(*keep, *typed))


def registry_companies(lines: DataFrame) -> DataFrame:
    """Type-1 (company) records of fixed-width registry lines as typed rows; rejects excluded."""
    return _parse(lines, codes.COMPANY_RECORD, codes.COMPANY_LAYOUT, COMPANY_COLUMNS, COMPANY_INT_FIELDS,
                  company_reject_reason())


def registry_partners(lines: DataFrame) -> DataFrame:
    """Type-2 (partner) records of fixed-width registry lines as typed rows; rejects excluded."""
    return _parse(lines, codes.PARTNER_RECORD, codes.PARTNER_LAYOUT, PARTNER_COLUMNS, PARTNER_INT_FIELDS,
                  partner_reject_reason())


def registry_rejects(lines: DataFrame) -> DataFrame:
    """Company and partner lines that the loads refuse, with file, line number and reason."""
    kind = _record_type()
    reason = (F.when(kind == codes.COMPANY_RECORD, company_reject_reason())
              .when(kind == codes.PARTNER_RECORD, partner_reject_reason()))
    return (lines.withColumn("motivo", reason).where(F.col("motivo").isNotNull())
            .select("arquivo", "num_linha", F.when(kind == codes.COMPANY_RECORD, F.lit("empresa"))
                    .otherwise(F.lit("socio")).alias("registro"), "motivo", "linha"))


def registry_load_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: lines read, company and partner records, rejected lines and other types.

    One aggregation pass; it shuffles only one row per file per task.
    """
    kind = _record_type()
    rejected = (F.when(kind == codes.COMPANY_RECORD, company_reject_reason().isNotNull())
                .when(kind == codes.PARTNER_RECORD, partner_reject_reason().isNotNull()).otherwise(F.lit(False)))
    return lines.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("lidas"),
        F.count_if(kind == codes.COMPANY_RECORD).alias("empresas"),
        F.count_if(kind == codes.PARTNER_RECORD).alias("socios"),
        F.count_if(rejected).alias("rejeitadas"),
        F.count_if(~kind.isin(codes.COMPANY_RECORD, codes.PARTNER_RECORD)).alias("outras"))


# ---------------------------------------------------------------- portal pages

_HREF = r"""(?is)<a\b[^>]*?\shref\s*=\s*["']([^"']*)["']"""
_ANCHOR = r"""(?is)<a\b[^>]*?\shref\s*=\s*["']([^"']*)["'][^>]*>(.*?)</a\s*>"""
_LIST_TAG = r"""(?is)</?li\b[^>]*>"""
_CLASS_ATTR = r"""(?is)\bclass\s*=\s*["']([^"']*)["']"""
_TAGS = r"<[^>]*>"


def last_download_link(pages: DataFrame, feed: str = "ceis", base: str = "") -> DataFrame:
    """Per page, ``base`` plus the last anchor href pointing into the feed's download folder."""
    needle = f"/download-de-dados/{feed}/"
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(_HREF), 1)
    kept = F.filter(hrefs, lambda h: F.contains(h, F.lit(needle)))
    return (pages.select("page_id", F.try_element_at(kept, F.lit(-1)).alias("last"))
            .where(F.col("last").isNotNull())
            .select("page_id", F.concat(F.lit(base), F.col("last")).alias("link")))


def labelled_resource_link(pages: DataFrame, item_class: str = "resource-item", phrase: str = "em CSV",
                           caption: str = "Ir para recurso") -> DataFrame:
    """Per page, the href of the last anchor captioned ``caption`` inside a list item of class
    ``item_class`` whose text mentions ``phrase``.

    Items may hold lists of their own: pages are cut at list-item tags, and an item lasts until the
    next tag of its own depth. Items without an end tag last to the end of the page.
    """
    tags, parts = F.regexp_extract_all("html", F.lit(_LIST_TAG), 0), F.split("html", _LIST_TAG, -1)
    cuts = (pages.select("page_id", F.posexplode(F.arrays_zip(tags.alias("tag"), F.slice(parts, 2, F.size(parts)).alias("part"))))
            .select("page_id", "pos", "col.tag", "col.part").withColumn("opens", ~F.startswith("tag", F.lit("</"))))
    depth = F.sum(F.when(F.col("opens"), 1).otherwise(-1)).over(Window.partitionBy("page_id").orderBy("pos"))
    cuts = cuts.withColumn("depth", depth + F.when(F.col("opens"), 0).otherwise(1))
    end = F.lead("pos").over(Window.partitionBy("page_id", "depth").orderBy("pos"))
    classes = F.split(F.trim(F.regexp_extract("tag", _CLASS_ATTR, 1)), r"\s+")
    items = (cuts.withColumn("end", F.coalesce(end, F.lit(2**31 - 1))).where(F.col("opens") & F.array_contains(classes, item_class))
             .select("page_id", F.col("pos").alias("start"), "end"))
    inside = (F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("end"))
    held = items.join(cuts.select("page_id", "pos", "part"), "page_id").where(inside)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "part"))), lambda p: p["part"]), "")
    items = (held.groupBy("page_id", "start", "end").agg(text.alias("text"))
             .where(F.contains(F.regexp_replace("text", _TAGS, ""), F.lit(phrase))).drop("text"))
    anchors = cuts.select("page_id", "pos", F.posexplode(F.arrays_zip(
        F.regexp_extract_all("part", F.lit(_ANCHOR), 1).alias("href"),
        F.regexp_extract_all("part", F.lit(_ANCHOR), 2).alias("label"))).alias("a_pos", "a"))
    captioned = anchors.where(F.regexp_replace(F.regexp_replace("a.label", _TAGS, ""), r"^\s+|\s+$", "") == caption)
    return captioned.join(items, "page_id").where(inside).groupBy("page_id").agg(
        F.max_by(F.col("a.href"), F.struct("pos", "a_pos")).alias("link"))


def html_table_rows(pages: DataFrame, skip_cells: int = 1, id_col: str = "page_id",
                    no_records: str = codes.HTML_NO_RECORDS, drop_caption: str = codes.HTML_VALUE_CAPTION) -> DataFrame:
    """Data rows of each page's first HTML table: ``(id, row_no, cells)``.

    Header rows (only ``th`` cells) and the no-records row are skipped, and the first
    ``skip_cells`` cells of each row dropped. Cell text has tags removed, entities for spaces
    and ampersands decoded, the value caption removed and blanks trimmed; commas stay as they are.
    """
    table = F.regexp_extract(F.col("html"), r"(?is)<table\b.*?</table\s*>", 0)
    rows = pages.select(F.col(id_col), F.posexplode(F.regexp_extract_all(table, F.lit(r"(?is)<tr\b.*?</tr\s*>"), 0))
                        .alias("row_no", "tr"))
    cells = F.regexp_extract_all("tr", F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)
    is_header = ~F.col("tr").rlike(r"(?is)<td\b")

    def clean(c: Column) -> Column:
        t = F.regexp_replace(c, _TAGS, "")
        t = scrub_text(t, {"&nbsp;": " ", "&amp;": "&", drop_caption: ""})
        return F.trim(F.regexp_replace(t, r"\s+", " "))

    cleaned = F.transform(cells, clean)
    out = rows.where(~is_header).select(id_col, "row_no", F.slice(cleaned, skip_cells + 1, F.greatest(F.size(cleaned), F.lit(1))).alias("cells"))
    return out.where(~F.exists("cells", lambda c: c == no_records) & (F.size("cells") > 0))


# ---------------------------------------------------------------- other feeds (landed files)


def barred_nonprofits(rows: DataFrame) -> DataFrame:
    """Barred non-profit entities: five text columns from the normalised CSV headers."""
    return rows.select(
        F.col("CNPJ_ENTIDADE").alias("cnpj_entidade"), F.col("NOME_ENTIDADE").alias("nome_entidade"),
        F.col("NUMERO_CONVENIO").alias("numero_convenio"), F.col("ORGAO_CONCEDENTE").alias("orgao_concedente"),
        F.col("MOTIVO_DO_IMPEDIMENTO").alias("motivo_impedimento"))


def leniency_agreements(records: DataFrame) -> DataFrame:
    """Leniency agreements: eleven columns from flat JSON records; the tax id stays as published."""
    return records.select(
        F.col("cnpj").cast("string").alias("cnpj"), F.col("dataFimAcordo").cast("string").alias("data_fim_acordo"),
        F.col("dataInicioAcordo").cast("string").alias("data_inicio_acordo"), F.col("id").try_cast("int").alias("id"),
        F.col("nomeEmpresa").cast("string").alias("nome_empresa"),
        F.col("orgaoResponsavel").cast("string").alias("orgao_responsavel"),
        F.col("nomeFantasia").cast("string").alias("nome_fantasia"),
        F.col("quantidade").try_cast("int").alias("quantidade"),
        F.col("razaoSocial").cast("string").alias("razao_social"),
        F.col("situacaoAcordo").cast("string").alias("situacao_acordo"),
        F.col("ufEmpresa").cast("string").alias("uf_empresa"))


# Child tables of the punished-companies feed: table -> (column, JSON path) after the record id.
PUNISHED_TABLES = {
    "dados_cnep": [("data_referencia", "dataReferencia"), ("data_inicio_sancao", "dataInicioSancao"),
                   ("data_fim_sancao", "dataFimSancao"), ("data_tran_julgado", "dataTransitadoJulgado"),
                   ("data_origem_info", "dataOrigemInformacao"), ("valor_multa", "valorMulta"),
                   ("texto_publicacao", "textoPublicacao"), ("link_publicacao", "linkPublicacao"),
                   ("detalhamento_publicacao", "detalhamentoPublicacao"), ("numero_processo", "numeroProcesso"),
                   ("abrang_def_dec_judicial", "abrangenciaDefinidaDecisaoJudicial"),
                   ("info_org_sancionador", "informacoesAdicionaisDoOrgaoSancionador")],
    "tipo_sancao": [("desc_resumida", "tipoSancao.descricaoResumida"), ("desc_portal", "tipoSancao.descricaoPortal")],
    "fonte_sancao": [("nome_exibicao", "fonteSancao.nomeExibicao"), ("telefone_contato", "fonteSancao.telefoneContato"),
                     ("endereco_contato", "fonteSancao.enderecoContato")],
    "legislacao": [("fund_legal", "legislacao.fundamentacaoLegal"),
                   ("desc_fund_legal", "legislacao.descricaoFundamentacaoLegal")],
    "orgao_sancionador": [("nome", "orgaoSancionador.nome"), ("sigla_uf", "orgaoSancionador.siglaUf"),
                          ("poder", "orgaoSancionador.poder")],
    "pessoa": [("numero_insc_social", "pessoa.numeroInscricaoSocial"), ("nome", "pessoa.nome"),
               ("razao_social_receita", "pessoa.razaoSocialReceita"),
               ("nome_fantasia", "pessoa.nomeFantasiaReceita"), ("codigo_secao", "pessoa.cnae.codigoSecao"),
               ("secao", "pessoa.cnae.secao"), ("cod_sub_classe", "pessoa.cnae.codigoSubclasse"),
               ("sub_classe", "pessoa.cnae.subclasse"), ("cod_divisao", "pessoa.cnae.codigoDivisao"),
               ("localidade", "pessoa.localidadePessoa"), ("data_abertura", "pessoa.dataAbertura"),
               ("end_eletronico", "pessoa.enderecoEletronico"), ("numero_telefone", "pessoa.numeroTelefone"),
               ("desc_logradouro", "pessoa.descricaoLogradouro"), ("numero_endereco", "pessoa.numeroEndereco"),
               ("complemento_endereco", "pessoa.complementoEndereco"), ("numero_cep", "pessoa.numeroCEP"),
               ("nome_bairro", "pessoa.nomeBairro"), ("cod_formatado", "pessoa.codigoFormatado"),
               ("tipo_codigo", "pessoa.tipoCodigo"), ("tipo_pessoa", "pessoa.tipoPessoa")],
    "pessoa_cnae": [("numero_insc_social", "pessoa.numeroInscricaoSocial"), ("divisao", "pessoa.cnae.divisao"),
                    ("cod_grupo", "pessoa.cnae.codigoGrupo"), ("grupo", "pessoa.cnae.grupo"),
                    ("cod_classe", "pessoa.cnae.codigoClasse"), ("classe", "pessoa.cnae.classe")],
    "pessoa_municipio": [("numero_insc_social", "pessoa.numeroInscricaoSocial"),
                         ("cod_ibge", "pessoa.municipio.codigoIBGE"), ("nome_ibge", "pessoa.municipio.nomeIBGE"),
                         ("pais", "pessoa.municipio.pais"), ("sigla_uf", "pessoa.municipio.uf.sigla"),
                         ("nome_uf", "pessoa.municipio.uf.nome")],
    "pessoa_natureza_juridica": [("numero_insc_social", "pessoa.numeroInscricaoSocial"),
                                 ("codigo", "pessoa.naturezaJuridica.codigo"),
                                 ("descricao", "pessoa.naturezaJuridica.descricao"),
                                 ("cod_tipo", "pessoa.naturezaJuridica.codigoTipo"),
                                 ("desc_tipo", "pessoa.naturezaJuridica.descricaoTipo")],
    "sancionado": [("nome", "sancionado.nome"), ("cod_formatado", "sancionado.codigoFormatado")],
}


def _path(records: DataFrame, path: str) -> Column:
    """A nested field if the records carry it, else null (a feed may omit an optional object)."""
    fields = records.schema
    for part in path.split("."):
        names = {f.name: f for f in getattr(fields, "fields", [])}
        if part not in names:
            return F.lit(None)
        fields = names[part].dataType
    return F.col(path)


def _punished_columns(records: DataFrame) -> dict[str, list[Column]]:
    """Per shredded table, its columns: the record ``id`` first, then the table's fields."""
    out = {}
    for table, cols in PUNISHED_TABLES.items():
        sel = [F.col("id").try_cast("int").alias("id")]
        for name, path in cols:
            typ = "int" if path.endswith("codigoIBGE") else "string"
            sel.append(_path(records, path).cast("string").try_cast(typ).alias(name))
        out[table] = sel
    return out


def punished_companies(records: DataFrame) -> dict[str, DataFrame]:
    """Shred nested punished-company records into a parent and nine one-to-one child tables.

    Every table starts with the record ``id`` (integer); ``codigoIBGE`` is an integer and every
    other value text. One row per record in each table, no de-duplication. Each table is its own
    projection of ``records``: a caller writing all ten should persist the parsed records first,
    or use :func:`punished_company_rows`.
    """
    return {table: records.select(*cols) for table, cols in _punished_columns(records).items()}


def punished_company_rows(records: DataFrame) -> DataFrame:
    """The ten shredded tables as one long frame ``(tabela, id, campos)`` in a single pass.

    Each record yields one row per table (``campos`` the table's fields as JSON text), from one
    projection of the records, so the source is read and parsed once rather than once per table.
    """
    rows = [F.struct(F.lit(table).alias("tabela"), cols[0].alias("id"), F.to_json(F.struct(*cols[1:])).alias("campos"))
            for table, cols in _punished_columns(records).items()]
    return records.select(F.inline(F.array(*rows)))


def disqualified_officials(rows: DataFrame) -> DataFrame:
    """People barred from public office: six columns, CPF punctuation removed."""
    return rows.select(
        strip_tax_id(F.col("CPF"), company_slash=False).alias("cpf"), F.col("`Nome do Responsável`").alias("nome"),
        F.col("`Processo `").alias("processo"), F.col("`Deliberação`").alias("deliberacao"),
        F.col("`Trânsito em Julgado`").alias("data_transito"), F.col("`Data Final`").alias("data_final"))


def deputies(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Deputies from a listing joined with landed per-deputy detail responses; one row per deputy.

    ``listing(id, uri)`` holds the listing entries; ``details(uri, body)`` the landed detail
    responses, each a JSON object ``{dados: {id, nomeCivil, cpf, ultimoStatus: {situacao}}}``.
    The civil name loses its apostrophes.
    """
    schema = ("dados STRUCT<id: BIGINT, nomeCivil: STRING, cpf: STRING, "
              "ultimoStatus: STRUCT<situacao: STRING>>")
    parsed = details.select(F.ltrim("uri").alias("uri"), F.from_json("body", schema).alias("d"))
    joined = listing.select(F.ltrim("uri").alias("uri"), "id").join(parsed, "uri")
    one = first_per_key(joined.select(
        F.col("id").cast("string").alias("numero"),
        F.replace(F.col("d.dados.nomeCivil"), F.lit("'"), F.lit("")).alias("nome"),
        F.col("d.dados.cpf").alias("cpf"), F.col("d.dados.ultimoStatus.situacao").alias("situacao")),
        "numero", ["cpf"])
    return one


def senators(candidates: DataFrame, office: str = "SENADOR", not_elected: str = "NÃO ELEITO") -> DataFrame:
    """Senate candidates not marked not elected; first row per CPF, earlier year then earlier line.

    ``candidates(ano, num_linha, fields)`` holds each landed CSV line's fields (an array, from
    :func:`probity.sources.files.read_positional` or the zip reader). Positions: 14 office,
    17 name, 18 number, 20 CPF, 53 result. The result must differ from ``not_elected`` exactly
    (a substring test would also drop the elected). Rows of an unknown year come after every year.
    """
    f = F.col("fields")
    rows = candidates.where((F.get(f, 14) == office) & (F.coalesce(F.get(f, 53), F.lit("")) != not_elected)).select(
        F.col("ano").isNull().alias("sem_ano"), "ano", "num_linha", F.get(f, 18).alias("numero"),
        F.get(f, 17).alias("nome"), F.get(f, 20).alias("cpf"), F.get(f, 53).alias("situacao"))
    return first_per_key(rows, "cpf", ["sem_ano", "ano", "num_linha"]).select("numero", "nome", "cpf", "situacao")


def legislators(deputies_df: DataFrame, senators_df: DataFrame) -> DataFrame:
    """Both houses in one table with status and a role constant."""
    return union_all([
        deputies_df.select("numero", "nome", "cpf", "situacao", F.lit("Deputado").alias("cargo")),
        senators_df.select("numero", "nome", "cpf", "situacao", F.lit("Senador").alias("cargo")),
    ])


# ---------------------------------------------------------------- state sanction reports

_CPF_MASK = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
_CNPJ_MASK = r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}"
_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"
REPORT_COLUMNS = ("cpf", "cnpj", "nome", "tipo_penalidade", "data_inicio_penalidade", "data_fim_penalidade",
                  "data_despacho", "orgao_aplicador")


def report_sanctions(pages: DataFrame, header: str = "", footer_from: str = "www.cagef") -> tuple[DataFrame, DataFrame]:
    """State sanctions from report page text, as ``(accepted, rejected)``.

    Each page (``path, page_no, text``) loses its footer (from ``footer_from`` to the end of the
    line) and fixed ``header``; a record starts at each formatted tax id, and text before a
    page's first id is dropped (a record continued from the previous page is lost, as in the
    published feed). A record is tax id, name, penalty, start date, optional end date, dispatch
    date and agency, with no separators; the penalty is the first listed keyword present.
    Records with no keyword, or with text left in a date field, are rejected.
    """
    text = F.regexp_replace("text", f"(?m){_escape(footer_from)}.*$", "")
    if header:
        text = F.replace(text, F.lit(header), F.lit(""))
    pieces = pages.select("path", "page_no", F.posexplode(F.split(text, f"(?=({_CNPJ_MASK}|{_CPF_MASK}))"))
                          .alias("rec_no", "rec"))
    rec = F.trim(F.regexp_replace("rec", r"\s+", " "))
    records = pieces.select("path", "page_no", "rec_no", rec.alias("rec")).where(
        F.col("rec").rlike(f"^({_CNPJ_MASK}|{_CPF_MASK})"))
    with_doc = records.withColumn("doc", F.regexp_extract("rec", f"^({_CNPJ_MASK}|{_CPF_MASK})", 1))
    with_rest = with_doc.withColumn("rest", F.expr("substring(rec, length(doc) + 1)"))
    keyword = None
    for kw in codes.REPORT_PENALTY_KEYWORDS:
        hit = F.contains(F.col("rest"), F.lit(kw))
        keyword = F.when(hit, F.lit(kw)) if keyword is None else keyword.when(hit, F.lit(kw))
    parsed = with_rest.withColumn("kw", keyword)
    name = F.trim(F.expr("substring(rest, 1, instr(rest, kw) - 1)"))
    after = F.expr("substring(rest, instr(rest, kw) + length(kw))")
    agency = F.trim(F.regexp_replace(after, f"^\\s*({_DATE}\\s*)+", ""))
    leftover = F.regexp_extract(after, f"^\\s*((?:{_DATE}\\s*)*)", 1)
    # Only the dates right after the penalty are the record's; the agency's text may hold others.
    dates = F.regexp_extract_all(leftover, F.lit(_DATE), 0)
    n = F.size(dates)
    start = F.get(dates, 0)
    end = F.when(n >= 3, F.get(dates, 1)).otherwise(F.lit(""))
    dispatch = F.when(n >= 3, F.get(dates, 2)).when(n == 2, F.get(dates, 1)).otherwise(F.lit(""))
    is_cnpj = F.col("doc").rlike(f"^{_CNPJ_MASK}$")
    digits = strip_tax_id("doc")
    shaped = parsed.select(
        "path", "page_no", "rec_no", "rec", "kw",
        F.when(is_cnpj, F.lit("")).otherwise(digits).alias("cpf"),
        F.when(is_cnpj, digits).otherwise(F.lit("")).alias("cnpj"),
        name.alias("nome"), canonical_label(F.col("kw"), codes.REPORT_PENALTY_ALIASES).alias("tipo_penalidade"),
        F.coalesce(start, F.lit("")).alias("data_inicio_penalidade"), end.alias("data_fim_penalidade"),
        dispatch.alias("data_despacho"), agency.alias("orgao_aplicador"),
        (n.between(2, 3) & (F.length(leftover) > 0)).alias("dates_ok"))
    ok = F.col("kw").isNotNull() & F.col("dates_ok")
    accepted = shaped.where(ok).select(*REPORT_COLUMNS)
    rejected = shaped.where(~ok | F.col("kw").isNull()).select("path", "page_no", "rec_no", "rec")
    return accepted, rejected


def _escape(text: str) -> str:
    import re
    return re.escape(text)


SHEET_KEEP = ("CPF/CNPJ", "Nome/Razão Social ", "Enquadramento Legal", "Data de Efetivação", "Status")


def sheet_sanctions(exports: list[DataFrame]) -> DataFrame:
    """State sanctions from per-status sheet exports: merged, tax id split by length, six columns.

    The exports (one DataFrame per sheet, columns named by its header row) are merged pairwise by
    a full outer join on all shared columns, null matching null -- a merge, not a union, so a row
    found m times in one export and n times in another comes out m x n times.
    """
    from probity.operators import natural_outer_merge
    merged = exports[0]
    for other in exports[1:]:
        merged = natural_outer_merge(merged, other)
    cpf, cnpj = split_tax_id(F.col("`CPF/CNPJ`"), by="length")
    return merged.select(cpf.alias("cpf"), cnpj.alias("cnpj"), F.col("`Nome/Razão Social `").alias("nome"),
                         F.col("`Enquadramento Legal`").alias("enquadramento_legal"),
                         F.col("`Data de Efetivação`").cast("string").alias("data_sancao"),
                         F.col("Status").alias("status"))


HTML_TARGET = ("TIPO_MEDIDA", "PODER", "SECRETARIA_ORG", "UGE", "NUMERO_PROCESSO", "TIPO_PESSOA", "RAZAO_SOCIAL",
               "CNPJ_CPF", "TIPO_SANCAO", "PERIODO_SANCAO", "DATA_INICIO", "DATA_TERMINO", "ABRANGENCIA_PENALIDADE",
               "VALOR_MULTA")
_HTML_TARGET_OF = {
    "PODER": "PODER", "SECRETARIA/ORGAO": "SECRETARIA_ORG", "UGE": "UGE", "NUMERO DO PROCESSO": "NUMERO_PROCESSO",
    "TIPO DE PESSOA": "TIPO_PESSOA", "RAZAO SOCIAL/NOME": "RAZAO_SOCIAL", "CNPJ/CPF": "CNPJ_CPF",
    "TIPO DE SANCAO": "TIPO_SANCAO", "VALOR MULTA": "VALOR_MULTA", "PERIODO DE SANCAO": "PERIODO_SANCAO",
    "DATA INICIO": "DATA_INICIO", "DATA TERMINO": "DATA_TERMINO", "ABRANGENCIA DA PENALIDADE": "ABRANGENCIA_PENALIDADE",
}


def _html_kind() -> Column:
    return F.regexp_extract(F.col("path"), r"([^/]+?)_[0-9]+_[0-9]+\.[A-Za-z]+$", 1)


def html_rejects(exports: DataFrame) -> DataFrame:
    """The exports that :func:`html_sanctions` cannot place, as ``(path, motivo)``: no text, or a name of no known kind."""
    no_text = F.coalesce(F.trim("html"), F.lit("")) == ""
    unknown = ~F.coalesce(_html_kind().isin(*codes.HTML_KIND_COLUMNS), F.lit(False))
    return exports.where(no_text | unknown).select("path", F.when(unknown, F.lit("tipo_desconhecido")).otherwise(F.lit("vazio")).alias("motivo"))


def html_sanctions(exports: DataFrame, decimal_comma_to_dot: bool = False) -> DataFrame:
    """Restrictions, fines and warnings from HTML table exports, aligned to one 14-column table.

    ``exports(path, html)`` holds landed files named ``<kind>_<page>_<item>.xls``; the kind tags
    each row (``TIPO_MEDIDA``) and picks its columns. Every table row is kept, and money keeps its
    decimal comma unless ``decimal_comma_to_dot``. :func:`html_rejects` returns files of other names.
    """
    tagged = html_table_rows(exports, id_col="path").withColumn("kind", _html_kind())
    parts = []
    for k, extra in codes.HTML_KIND_COLUMNS.items():
        names = [*codes.HTML_COMMON_COLUMNS, *extra]
        sel = [F.lit(k).alias("TIPO_MEDIDA")]
        for i, src in enumerate(names):
            value = F.get(F.col("cells"), i)
            if decimal_comma_to_dot and src == "VALOR MULTA":
                value = F.replace(value, F.lit(","), F.lit("."))
            sel.append(F.coalesce(value, F.lit("")).alias(_HTML_TARGET_OF[src]))
        parts.append(tagged.where(F.col("kind") == k).select(*sel))
    return union_aligned(parts, HTML_TARGET, fill="")


def contract_object_text(value) -> Column:
    """Contract object text as published: NUL characters removed."""
    return remove_nul(value)


def _slice_sql(start: int, end: int) -> str:
    return f"regexp_replace(substring(linha, {start + 1}, {end - start}), '^[\\s\\xa0\\x85]+|[\\s\\xa0\\x85]+$', '', 'g')"


def _digits_ok_sql(expr: str) -> str:
    return f"({expr} = '' OR regexp_full_match({expr}, '[0-9]+'))"


def _int_sql(expr: str) -> str:
    return f"CASE WHEN {expr} = '' THEN NULL ELSE TRY_CAST({expr} AS INTEGER) END"


def _registry_sql(layout: dict, columns, int_fields, record: str, extra_reject: str) -> str:
    fields = ",\n       ".join(
        (_int_sql(_slice_sql(*layout[c])) if c in int_fields
         else (f"CASE WHEN {_slice_sql(*layout[c])} = 'S/N' THEN '' ELSE {_slice_sql(*layout[c])} END"
               if c == "numero" else _slice_sql(*layout[c]))) + f" AS {c}"
        for c in columns)
    ok = " AND ".join(_digits_ok_sql(_slice_sql(*layout[c])) for c in int_fields)
    return f"""
SELECT {fields}
FROM receita_linha
WHERE substring(linha, 1, 1) = '{record}' AND {ok} AND {extra_reject}
"""


COMPANY_REGISTRY_LOAD_SQL = _registry_sql(
    codes.COMPANY_LAYOUT, COMPANY_COLUMNS, COMPANY_INT_FIELDS, codes.COMPANY_RECORD,
    f"length(linha) >= {codes.COMPANY_MIN_LENGTH} AND length({_slice_sql(*codes.COMPANY_LAYOUT['email'])}) <= 100")
REGISTRY_PARTNERS_LOAD_SQL = _registry_sql(
    codes.PARTNER_LAYOUT, PARTNER_COLUMNS, PARTNER_INT_FIELDS, codes.PARTNER_RECORD,
    f"length({_slice_sql(*codes.PARTNER_LAYOUT['nome_socio'])}) <= 100")

REGISTRY_LOAD_COUNTS_SQL = f"""
WITH ok_c AS (SELECT arquivo, num_linha, linha FROM receita_linha
              WHERE substring(linha, 1, 1) = '1'
                AND {' AND '.join(_digits_ok_sql(_slice_sql(*codes.COMPANY_LAYOUT[c])) for c in COMPANY_INT_FIELDS)}
                AND length(linha) >= 889 AND length({_slice_sql(*codes.COMPANY_LAYOUT['email'])}) <= 100),
ok_p AS (SELECT arquivo, num_linha, linha FROM receita_linha
         WHERE substring(linha, 1, 1) = '2'
           AND {' AND '.join(_digits_ok_sql(_slice_sql(*codes.PARTNER_LAYOUT[c])) for c in PARTNER_INT_FIELDS)}
           AND length({_slice_sql(*codes.PARTNER_LAYOUT['nome_socio'])}) <= 100),
t AS (SELECT arquivo, count(*) AS lidas,
             count(*) FILTER (WHERE substring(linha, 1, 1) = '1') AS empresas,
             count(*) FILTER (WHERE substring(linha, 1, 1) = '2') AS socios,
             count(*) FILTER (WHERE substring(linha, 1, 1) NOT IN ('1', '2')) AS outras
      FROM receita_linha GROUP BY arquivo),
a AS (SELECT arquivo, count(*) AS aceitas FROM (SELECT * FROM ok_c UNION ALL SELECT * FROM ok_p) u GROUP BY arquivo)
SELECT t.arquivo, t.lidas, t.empresas, t.socios, t.empresas + t.socios - coalesce(a.aceitas, 0) AS rejeitadas, t.outras
FROM t LEFT JOIN a ON a.arquivo = t.arquivo
"""


# ---------------------------------------------------------------- whole loads from landed files

NONPROFIT_HEADERS = ("CNPJ_ENTIDADE", "NOME_ENTIDADE", "NUMERO_CONVENIO", "ORGAO_CONCEDENTE", "MOTIVO_DO_IMPEDIMENTO")


def barred_nonprofits_from_archives(files: DataFrame, sep: str = ";") -> DataFrame:
    """Full reload of barred non-profits from zipped Latin-1 CSV files ``(path, content)``."""
    from probity.sources.files import delimited_lines, zip_member_lines
    rows = delimited_lines(zip_member_lines(files), NONPROFIT_HEADERS, sep=sep)
    return barred_nonprofits(rows)


LENIENCY_SCHEMA = ("cnpj STRING, dataFimAcordo STRING, dataInicioAcordo STRING, id BIGINT, nomeEmpresa STRING, "
                   "orgaoResponsavel STRING, nomeFantasia STRING, quantidade BIGINT, razaoSocial STRING, "
                   "situacaoAcordo STRING, ufEmpresa STRING")


def leniency_agreements_from_documents(documents: DataFrame) -> DataFrame:
    """Leniency agreements from landed JSON documents ``(path, body)``, each a JSON array."""
    from probity.sources.files import json_records
    return leniency_agreements(json_records(documents, LENIENCY_SCHEMA))


PUNISHED_SCHEMA = (
    "id BIGINT, dataReferencia STRING, dataInicioSancao STRING, dataFimSancao STRING, dataTransitadoJulgado STRING, "
    "dataOrigemInformacao STRING, valorMulta STRING, textoPublicacao STRING, linkPublicacao STRING, "
    "detalhamentoPublicacao STRING, numeroProcesso STRING, abrangenciaDefinidaDecisaoJudicial STRING, "
    "informacoesAdicionaisDoOrgaoSancionador STRING, "
    "tipoSancao STRUCT<descricaoResumida: STRING, descricaoPortal: STRING>, "
    "fonteSancao STRUCT<nomeExibicao: STRING, telefoneContato: STRING, enderecoContato: STRING>, "
    "legislacao STRUCT<fundamentacaoLegal: STRING, descricaoFundamentacaoLegal: STRING>, "
    "orgaoSancionador STRUCT<nome: STRING, siglaUf: STRING, poder: STRING>, "
    "pessoa STRUCT<numeroInscricaoSocial: STRING, nome: STRING, razaoSocialReceita: STRING, "
    "nomeFantasiaReceita: STRING, cnae: STRUCT<codigoSecao: STRING, secao: STRING, codigoSubclasse: STRING, "
    "subclasse: STRING, codigoDivisao: STRING, divisao: STRING, codigoGrupo: STRING, grupo: STRING, "
    "codigoClasse: STRING, classe: STRING>, localidadePessoa: STRING, dataAbertura: STRING, "
    "enderecoEletronico: STRING, numeroTelefone: STRING, descricaoLogradouro: STRING, numeroEndereco: STRING, "
    "complementoEndereco: STRING, numeroCEP: STRING, nomeBairro: STRING, codigoFormatado: STRING, "
    "tipoCodigo: STRING, tipoPessoa: STRING, municipio: STRUCT<codigoIBGE: STRING, nomeIBGE: STRING, "
    "pais: STRING, uf: STRUCT<sigla: STRING, nome: STRING>>, naturezaJuridica: STRUCT<codigo: STRING, "
    "descricao: STRING, codigoTipo: STRING, descricaoTipo: STRING>>, "
    "sancionado STRUCT<nome: STRING, codigoFormatado: STRING>")


def punished_companies_from_documents(documents: DataFrame) -> dict[str, DataFrame]:
    """The ten punished-company tables from landed JSON documents ``(path, body)``."""
    from probity.sources.files import json_records
    return punished_companies(json_records(documents, PUNISHED_SCHEMA))


def punished_company_rows_from_documents(documents: DataFrame) -> DataFrame:
    """The ten punished-company tables in long form, from landed JSON documents, in one pass."""
    from probity.sources.files import json_records
    return punished_company_rows(json_records(documents, PUNISHED_SCHEMA))


def shredded_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The shredded tables in one long frame ``(tabela, id, campos)``, ``campos`` as JSON text."""
    return union_all([df.select(F.lit(name).alias("tabela"), "id", F.to_json(F.struct(*[
        c for c in df.columns if c != "id"])).alias("campos")) for name, df in tables.items()])


OFFICIALS_SCHEMA = ("`CPF` STRING, `Nome do Responsável` STRING, `Processo ` STRING, `Deliberação` STRING, "
                    "`Trânsito em Julgado` STRING, `Data Final` STRING")


def disqualified_officials_from_files(spark, path: str) -> DataFrame:
    """People barred from public office from landed Latin-1 ';' CSV files under ``path``."""
    from probity.sources.files import read_delimited
    return disqualified_officials(read_delimited(spark, path, OFFICIALS_SCHEMA, sep=";", encoding="ISO-8859-1"))


DEPUTY_LISTING_SCHEMA = "id BIGINT, uri STRING"
DEPUTY_DETAIL_SCHEMA = "id BIGINT, nomeCivil STRING, cpf STRING, ultimoStatus STRUCT<situacao: STRING>"


def deputies_from_documents(listing_documents: DataFrame, details: DataFrame) -> DataFrame:
    """Deputies from landed listing documents ``(path, body)`` with a ``dados`` envelope and the
    landed per-deputy responses ``(uri, body)``."""
    from probity.sources.files import json_records
    return deputies(json_records(listing_documents, DEPUTY_LISTING_SCHEMA, envelope="dados"), details)


CANDIDATE_FIELDS = 54


def senators_from_archives(files: DataFrame, sep: str = ";") -> DataFrame:
    """Senators from zipped yearly candidate files named ``..._<year>...`` (positional, no header)."""
    from probity.sources.files import zip_member_lines
    lines = zip_member_lines(files)
    schema = ", ".join(f"`c{i}` string" for i in range(CANDIDATE_FIELDS))
    parsed = F.from_csv("line", schema, {"sep": sep, "quote": '"', "escape": '"'})
    year = F.regexp_extract("member", r"((?:19|20)[0-9]{2})", 1)
    candidates = lines.select(
        F.when(year != "", year.cast("int")).alias("ano"),
        F.col("line_no").alias("num_linha"),
        F.array(*[parsed[f"c{i}"] for i in range(CANDIDATE_FIELDS)]).alias("fields"))
    return senators(candidates)
