"""Hand-built inputs for the odd semantics the marts must keep (or fix), one case each.

All rows below are made up for the tests; ids and tax ids are short digit strings.
"""

import datetime as dt
from decimal import Decimal

import pytest

from probity.functions import parse_date_or_null, split_tax_id
from probity.plans import bidding, contracts, feeds, penalties, registry

AS_OF = dt.datetime(2020, 6, 15)
T = dt.datetime

BIDS = ("id_itfn_item_fornecedor bigint, id_frnd_fornecedor_compra string, id_cmpr_compra bigint, "
        "id_itcp_item_compra bigint, vl_preco_total_homolog decimal(18,2), dt_proposta timestamp_ntz")
PESSOA = ("id_pessoa bigint, tp_pessoa int, num_cpf_cnpj string, nom_nome string, id_fornecedor_proprietario bigint, "
          "tp_vinculo_fornecedor int, num_ddd string, num_telefone string, dsc_email string, "
          "num_participacao_acionaria decimal(9,4), uf string, dsc_cidade string, ind_cidade_ativa string, "
          "dt_sincronizacao_receita timestamp_ntz, data_hora_desvinculacao timestamp_ntz, nom_conjuge string, "
          "data_hora_desvinculacao_conjuge timestamp_ntz")
FORNECEDOR = ("id_fornecedor bigint, id_pessoa bigint, tp_fornecedor int, num_cpf_cnpj string, "
              "dt_cadastramento timestamp_ntz, dt_ultima_atualizacao timestamp_ntz, "
              "dt_vencimento_credenciamento timestamp_ntz, dt_validade_balanco timestamp_ntz, ind_ativo string, "
              "situacao_nivel3 int, situacao_nivel4 int, id_tipo_empresa int, id_cnae int, "
              "vl_capital_social decimal(18,2), cod_inscricao_estadual string")
OCORRENCIA = ("id_ocorrencia bigint, id_fornecedor bigint, id_fornecedor_infrator bigint, tp_pessoa_infrator int, "
              "num_cpf_cnpj_infrator string, id_tp_ocorrencia int, ind_excluida string, dt_inicial timestamp_ntz, "
              "dt_final timestamp_ntz, id_tp_ocorrencia_dinamica int, ind_impeditiva string, id_motivo int, "
              "dsc_motivo string, id_orgao_sancionador bigint, id_uasg bigint, nom_unidade string, dsc_detalhe string, "
              "dt_registro timestamp_ntz")


def person(pid, kind, num, owner, link, unlinked=None, name="P"):
    return (pid, kind, num, name, owner, link, None, None, None, None, None, None, None, None, unlinked, None, None)


def supplier(fid, pid, kind, num, expiry=None, level3=6, level4=6):
    return (fid, pid, kind, num, T(2010, 1, 1), None, expiry, None, "S", level3, level4, 1, 1, None, None)


def occurrence(oid, fid, kind, start, end, deleted="N", offender=None, offender_kind=None, offender_num=None,
               blocking=None):
    return (oid, fid, offender, offender_kind, offender_num, kind, deleted, start, end, None, blocking, 1, "m", 9, 9,
            "u", "d", start or T(2020, 1, 1))


def test_purchase_summary_and_bid_history(spark):
    bids = spark.createDataFrame([(1, "7", 1, 1, Decimal("10"), T(2020, 1, 1)), (2, "7", 1, 2, Decimal("0"), T(2020, 1, 1)),
                                  (3, "7", 2, 3, None, T(2020, 1, 1))], BIDS)
    s = bidding.purchase_summary(bids).collect()[0]
    assert (s.qtd_compra, s.qtd_item_compra, s.qtd_compra_homolog, s.qtd_item_compra_homolog) == (2, 3, 1, 1)
    assert s.valor_homologado == Decimal("10.00")
    hist = {r.ordem: r.valor for r in bidding.bid_history(bidding.purchase_summary(bids)).collect()}
    assert hist == {1: "2", 2: "1", 3: "3", 4: "1"}


def test_summary_spans_key_bands(spark):
    # One supplier bidding on one tender with items in two key bands is still one tender.
    bids = spark.createDataFrame([(1, "7", 1, 1, Decimal("5"), T(2020, 1, 1)),
                                  (2, "7", 1, 10_000_001, Decimal("5"), T(2020, 1, 1))], BIDS)
    assert bidding.purchase_summary(bids).collect()[0].qtd_compra == 1
    assert bidding.item_key_bands(bids, 10_000_000).count() == 2


def test_effective_end_is_not_greatest(spark):
    contrato = spark.createDataFrame([(1, T(2020, 1, 1), T(2022, 1, 1)), (2, T(2022, 1, 1), T(2021, 1, 1)),
                                      (3, T(2020, 1, 1), None)],
                                     "id_cntr_contrato bigint, dt_cntr_fim_vig_cont timestamp_ntz, "
                                     "dt_cntr_fim_vig_ult_cont timestamp_ntz")
    amend = spark.createDataFrame([(1, 1, 2, T(2021, 1, 1))], "id_tmad_termo_aditivo bigint, id_cntr_contrato bigint, "
                                  "id_tmad_tp_termo_aditivo int, dt_tmad_fim_vigencia timestamp_ntz")
    ends = {r.id_cntr_contrato: r.fim_efetivo for r in contracts.effective_contract_end(contrato, amend).collect()}
    assert ends == {1: T(2021, 1, 1), 2: T(2022, 1, 1), 3: None}


def test_appeal_ratio_fans_out(spark):
    appeals = spark.createDataFrame([(i, "u", 1, "55", T(2020, 1, 1)) for i in range(3)],
                                    "re_cod bigint, cliente_id string, cod_empresa bigint, cnpj_empresa string, "
                                    "dt_recurso timestamp_ntz")
    items = spark.createDataFrame([(1, "55", i, None) for i in range(10)],
                                  "prp_cod bigint, prp_cnpj string, ipp_cod bigint, spp_cod bigint")
    assert bidding.appeal_ratio(appeals, items).collect()[0].valor == "3 / 30"
    assert bidding.appeal_ratio(appeals, items, fan_out=False).collect()[0].valor == "3 / 10"
    assert bidding.disqualification_ratio(items).collect()[0].valor == "0 / 10"


def test_extended_contract_ratio(spark):
    contrato = spark.createDataFrame([(1, "9"), (2, "9"), (3, "9")], "id_cntr_contrato bigint, id_frnd_fornecedor string")
    amend = spark.createDataFrame([(1, 1, 2), (2, 1, 5), (3, 2, 1)],
                                  "id_tmad_termo_aditivo bigint, id_cntr_contrato bigint, id_tmad_tp_termo_aditivo int")
    assert contracts.extended_contract_ratio(contrato, amend).collect()[0].valor == "1 / 3"


def test_pad_tax_id(spark):
    pessoa = spark.createDataFrame([person(1, 1, "191", None, 3), person(2, 2, "191", None, 3),
                                    person(3, 3, "191", None, 3), person(4, 1, "123456789012", None, 3)], PESSOA)
    got = {r.id_pessoa: r.id_padded for r in registry.pad_supplier_tax_ids(pessoa).collect()}
    assert got == {1: "00000000191", 2: "00000000000191", 3: None, 4: "123456789012"}


def _registry(spark, occurrences, expiry=None):
    pessoa = spark.createDataFrame([person(1, 2, "191", 10, 1)], PESSOA)
    fornecedor = spark.createDataFrame([supplier(10, 1, 2, "191", expiry)], FORNECEDOR)
    ocorrencia = spark.createDataFrame(occurrences, OCORRENCIA)
    return pessoa, fornecedor, ocorrencia


def test_unfitness_of_individual_uses_offender_key(spark):
    fornecedor = spark.createDataFrame([supplier(5, 1, 1, "191")], FORNECEDOR)
    occ = spark.createDataFrame([occurrence(1, 5, 4, T(2020, 1, 1), None)], OCORRENCIA)
    assert penalties.supplier_penalties(occ, fornecedor).count() == 0
    assert penalties.supplier_penalties(occ, fornecedor, unfitness_individual_key="id_fornecedor").count() == 1


def test_penalties_counted_per_master_row(spark):
    pessoa = spark.createDataFrame([person(1, 2, "191", 10, 1), person(2, 2, "191", 11, 8)], PESSOA)
    fornecedor = spark.createDataFrame([supplier(10, 1, 2, "191")], FORNECEDOR)
    occ = spark.createDataFrame([occurrence(1, 10, 5, T(2020, 1, 1), T(2021, 1, 1))], OCORRENCIA)
    pens = penalties.supplier_penalties(occ, fornecedor)
    c = penalties.supplier_penalty_counts(pessoa, pens, AS_OF).collect()[0]
    assert (c.id_fornecedor, c.qtd_vigente, c.qtd_vencida) == ("00000000000191", 2, 0)


def _line(fields: dict, layout: dict, width: int, kind: str) -> str:
    chars = [" "] * width
    chars[0] = kind
    for name, value in fields.items():
        a, b = layout[name]
        for i, ch in enumerate(value[: b - a]):
            chars[a + i] = ch
    return "".join(chars)


def test_company_registry_lines(spark):
    from probity import codes
    ok = _line({"cnpj": "00000000000191", "matriz_filial": "1", "situacao": "02", "cnae": "1234567",
                "numero": "S/N", "email": "a@b.c"}, codes.COMPANY_LAYOUT, 956, "1")
    long_mail = _line({"cnpj": "00000000000192", "email": "x" * 101}, codes.COMPANY_LAYOUT, 956, "1")
    short = ok[:500]
    trailer = "9" + " " * 100
    partner = _line({"cnpj": "00000000000191", "id_socio": "2", "nome_socio": "FULANO", "percentual": "05000"},
                    codes.PARTNER_LAYOUT, 343, "2").rstrip()
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate([ok, long_mail, short, trailer, partner])],
                                  "arquivo string, num_linha bigint, linha string")
    companies = feeds.registry_companies(lines).collect()
    assert len(companies) == 1
    c = companies[0]
    assert (c.cnpj, c.matriz_filial, c.situacao, c.cnae, c.numero, c.email) == \
        ("00000000000191", 1, 2, 1234567, "", "a@b.c")
    p = feeds.registry_partners(lines).collect()[0]
    assert (p.id_socio, p.nome_socio, p.percentual, p.nome_pais) == (2, "FULANO", 5000, "")
    counts = feeds.registry_load_counts(lines).collect()[0]
    assert (counts.lidas, counts.empresas, counts.socios, counts.rejeitadas, counts.outras) == (5, 3, 1, 2, 1)
    reasons = sorted(r.motivo for r in feeds.registry_rejects(lines).collect())
    assert reasons == ["email_too_long", "short_line"]


def test_report_record_split(spark):
    # A made-up report page: text before the first tax id belongs to the previous page and is dropped.
    pages = spark.createDataFrame([("r.pdf", 1, "tail00.000.001/0001-00ALFAInidoneidade01/02/201905/02/2019ORG")],
                                  "path string, page_no bigint, text string")
    accepted, rejected = feeds.report_sanctions(pages)
    row = accepted.collect()[0]
    assert tuple(row) == ("", "00000001000100", "ALFA", "Inidoneidade", "01/02/2019", "", "05/02/2019", "ORG")
    assert rejected.count() == 0


def test_html_rows_keep_every_row_and_commas(spark):
    html = ("<table><tr><th>#</th><th>A</th></tr><tr><td>1</td><td>Executivo</td><td>1.234,56 "
            "Visualizar descrição do valor</td></tr><tr><td>2</td><td>Judiciario</td><td>7,00</td></tr>"
            "<tr><td>Nenhum registro encontrado</td></tr></table><table><tr><td>x</td></tr></table>")
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    rows = [r.cells for r in feeds.html_table_rows(pages).orderBy("row_no").collect()]
    assert rows == [["Executivo", "1.234,56"], ["Judiciario", "7,00"]]


def test_split_tax_id_rules(spark):
    df = spark.createDataFrame([("000.000.001-91",), ("00.000.000/0001-91",), ("00000000000191",)], "x string")
    by_length = [tuple(r) for r in df.select(*split_tax_id("x", by="length")).collect()]
    assert by_length == [("00000000191", ""), ("", "00000000000191"), ("00000000000191", "")]
    by_mask = [tuple(r) for r in df.select(*split_tax_id("x", by="mask")).collect()]
    assert by_mask == [("00000000191", ""), ("", "00000000000191"), ("", "00000000000191")]


@pytest.mark.parametrize("text,expected", [("1/2/2020", dt.date(2020, 2, 1)), ("31/02/2020", None), ("", None),
                                           ("Sem informação", None), ("01/02/2020 10:00", None),
                                           ("31/12/9999", dt.date(9999, 12, 31))])
def test_parse_date_or_null(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(parse_date_or_null("x").alias("d")).collect()[0].d == expected


def test_parse_date_bounds(spark):
    df = spark.createDataFrame([("31/12/9999",)], "x string")
    bounded = parse_date_or_null("x", bounds=(dt.date(1677, 9, 22), dt.date(2262, 4, 11)))
    assert df.select(bounded.alias("d")).collect()[0].d is None


def test_senators_first_row_per_cpf(spark):
    def fields(year, cpf, result):
        f = [""] * 54
        f[14], f[17], f[18], f[20], f[53] = "SENADOR", f"N{cpf}", f"{year}", cpf, result
        return f
    cands = spark.createDataFrame([(2018, 1, fields(2018, "1", "ELEITO")), (2014, 5, fields(2014, "1", "ELEITO")),
                                   (2014, 6, fields(2014, "2", "NÃO ELEITO")), (None, 1, fields("", "1", "ELEITO")),
                                   (None, 2, fields("", "3", "ELEITO"))],
                                  "ano int, num_linha bigint, fields array<string>")
    rows = sorted(tuple(r) for r in feeds.senators(cands).collect())
    # A file without a year in its name neither wins over a dated one nor is lost.
    assert rows == [("", "N3", "3", "ELEITO"), ("2014", "N1", "1", "ELEITO")]


def test_nul_characters_removed(spark):
    df = spark.createDataFrame([("a\u0000b",)], "s string")
    assert df.select(contracts.remove_nul("s").alias("s")).collect()[0].s == "ab"


def test_first_posting_is_earliest(spark):
    postings = spark.createDataFrame([("1", "A", "L1", "C", T(2021, 1, 1)), ("1", "B", "L2", "C", T(2020, 1, 1)),
                                      ("", "Z", None, "C", T(2019, 1, 1))],
                                     "num_cpf string, nom_nome string, dsc_lotacao string, dsc_cargo_funcao string, "
                                     "dt_consulta timestamp_ntz")
    got = {r.num_cpf: r.nom_nome for r in registry.first_posting_per_servant(postings).collect()}
    assert got == {"1": "B", "": "Z"}
