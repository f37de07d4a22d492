"""Readers for landed files: round trips and page extraction on small made-up inputs."""

import io
import json
import zipfile

from probity.plans import feeds
from probity.sources import files as sources


def _zip(members: dict[str, str], encoding="latin-1") -> bytearray:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode(encoding))
    return bytearray(buf.getvalue())


def test_zip_round_trip_latin1(spark):
    lines = ["CNPJ;NOME", '00012345000199;"Ação, Ltda"', "00000000000191;José"]
    files = spark.createDataFrame([("a.zip", _zip({"x.csv": "\r\n".join(lines)})),
                                   ("b.txt", bytearray(b"plain text, not an archive"))], "path string, content binary")
    got = sources.zip_member_lines(files).orderBy("line_no").collect()
    assert [r.line for r in got] == lines
    assert {r.path for r in got} == {"a.zip"}
    parsed = sources.delimited_lines(sources.zip_member_lines(files), ["cnpj", "nome"]).orderBy("line_no").collect()
    assert [(r.cnpj, r.nome) for r in parsed] == [("00012345000199", "Ação, Ltda"), ("00000000000191", "José")]


def test_json_records_with_envelope(spark):
    docs = spark.createDataFrame([("d", json.dumps({"dados": [{"id": 1, "uri": "u1"}, {"id": 2, "uri": "u2"}]}))],
                                 "path string, body string")
    rows = sources.json_records(docs, "id BIGINT, uri STRING", envelope="dados").collect()
    assert [(r.id, r.uri) for r in rows] == [(1, "u1"), (2, "u2")]


def test_broken_json_documents_are_reported(spark):
    """Made-up responses: one is cut short, one is empty, one is a message instead of records."""
    docs = spark.createDataFrame([("good", '{"dados": [{"id": 1}, {"id": 2}]}'), ("cut", '{"dados": [{"id": 3}, {"i'), ("empty", " "),
                                  ("null", None), ("none", '{"dados": []}'), ("other", '{"erro": "x"}')], "path string, body string")
    assert [r.id for r in sources.json_records(docs, "id BIGINT", envelope="dados").collect()] == [1, 2]
    rejects = {r.path: r.motivo for r in sources.json_rejects(docs, "id BIGINT", envelope="dados").collect()}
    assert rejects == {"cut": "malformado", "empty": "vazio", "null": "vazio", "other": "sem_registros"}
    arrays = spark.createDataFrame([("good", '[{"id": 1}]'), ("cut", '[{"id": 1}, {"id"')], "path string, body string")
    assert [r.path for r in sources.json_rejects(arrays, "id BIGINT").collect()] == ["cut"]
    assert sources.json_records(arrays, "id BIGINT").count() == 1


def test_link_after_a_nested_list(spark):
    item = '<li class="x resource-item">Dados {} <ul><li>a</li><li class="resource-item">b<a href="/{}">Ir para recurso</a></li></ul> {}'
    link = ' <a class="k" href="/{}"> <b>Ir para recurso</b>\n</a>'
    pages = spark.createDataFrame([
        (1, "<ul>" + item.format("em CSV", "inner", link.format("outer")) + "</li></ul>" + link.format("outside")),
        (2, "<ul>" + item.format("em PDF", "inner", link.format("outer")) + "</li></ul>"),
        (3, "<UL>" + item.format("em", "inner", "CSV" + link.format("split")) + "</LI></UL>"),
        (4, item.format("em CSV", "inner", "") + "</li>" + item.format("em CSV", "last", "")), (5, None), (6, "")], "page_id int, html string")
    got = {r.page_id: r.link for r in feeds.labelled_resource_link(pages).collect()}
    assert got == {1: "/outer", 4: "/last"}


def test_deputies_join_details(spark):
    # Made-up listing and detail responses; the name's apostrophe is removed.
    listing = spark.createDataFrame([("l", json.dumps({"dados": [{"id": 7, "uri": " u7"}]}))], "path string, body string")
    details = spark.createDataFrame([("u7", json.dumps({"dados": {"id": 7, "nomeCivil": "Joana D'Arc", "cpf": "123",
                                                                  "ultimoStatus": {"situacao": "Exercício"}}}))],
                                    "uri string, body string")
    rows = [tuple(r) for r in feeds.deputies_from_documents(listing, details).collect()]
    assert rows == [("7", "Joana DArc", "123", "Exercício")]


def test_latest_file_compares_numbers(spark):
    files = spark.createDataFrame([("x/Multas_9_3.xls",), ("x/Multas_10_1.xls",), ("x/Multas_10_2.xls",),
                                   ("x/Advertencias_2_1.xls",), ("x/readme.txt",)], "path string")
    got = {r.feed: r.path for r in sources.latest_file_per_feed(files).collect()}
    assert got == {"Multas": "x/Multas_10_2.xls", "Advertencias": "x/Advertencias_2_1.xls"}


def test_last_download_link(spark):
    html = ('<a href="/download-de-dados/ceis/20240101">a</a><A HREF="/x">x</A>'
            "<a class='b' href='/download-de-dados/ceis/20240105'>b</a><a href=\"/download-de-dados/cepim/1\">c</a>")
    pages = spark.createDataFrame([(1, html), (2, "<p>none</p>")], "page_id bigint, html string")
    rows = [tuple(r) for r in feeds.last_download_link(pages, "ceis", "https://portal").collect()]
    assert rows == [(1, "https://portal/download-de-dados/ceis/20240105")]


def test_labelled_resource_link(spark):
    html = ('<ul><li class="resource-item x"><a href="/r1">Ir para recurso</a> dados em CSV</li>'
            '<li class="other"><a href="/r2">Ir para recurso</a> em CSV</li>'
            '<li class="resource-item"><a href="/r3"> Ir para recurso </a> em CSV <a href="/r4">Baixar</a></li>'
            '<li class="resource-item"><a href="/r5">Ir para recurso</a> em JSON</li></ul>')
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    assert [tuple(r) for r in feeds.labelled_resource_link(pages).collect()] == [(1, "/r3")]


def test_sheet_rows_use_header_row(spark):
    def decoder(content: bytes):
        for n, line in enumerate(content.decode().split("\n"), start=1):
            yield n, line.split("\t")

    files = spark.createDataFrame([("s.xlsx", bytearray("Title\nA\tB\n1\t2\n3\t4".encode()))],
                                  "path string, content binary")
    rows = sources.sheet_rows(files, decoder).orderBy("row_no").collect()
    assert [dict(r.record) for r in rows] == [{"A": "1", "B": "2"}, {"A": "3", "B": "4"}]


def test_normalized_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`NÚMERO DO PROCESSO` int, `RAZÃO SOCIAL - CADASTRO RECEITA` int, `Tipo` int")
    assert sources.normalized_columns(df).columns == ["NUMERO_DO_PROCESSO", "RAZAO_SOCIAL_-_CADASTRO_RECEITA", "Tipo"]


def test_punished_company_rows_match_the_shredded_tables(spark):
    from probity.plans import feeds
    from tests.oracle import multiset

    # Made-up records: one with nested fields filled, one almost empty.
    docs = ['{"id": 1, "dataReferencia": "01/02/2020", "pessoa": {"nome": "ALFA", '
            '"municipio": {"codigoIBGE": "5300108", "uf": {"sigla": "DF"}}}, "tipoSancao": {"descricaoResumida": "4"}}',
            '{"id": 2}']
    records = spark.read.schema(feeds.PUNISHED_SCHEMA).json(spark.sparkContext.parallelize(docs))
    long = feeds.punished_company_rows(records)
    assert multiset(long.collect()) == multiset(feeds.shredded_rows(feeds.punished_companies(records)).collect())
    assert long.count() == 2 * len(feeds.PUNISHED_TABLES)
