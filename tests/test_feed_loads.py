"""Loads of landed feeds: every record or file is loaded or listed as rejected, and reloads keep one backup."""

import datetime as dt
import io
import json
import tempfile
import uuid
import zipfile

import pytest

from probity import sinks
from probity.plans import feed_loads


@pytest.fixture()
def database(spark):
    name = f"feeds_{uuid.uuid4().hex[:8]}"
    sinks.ensure_database(spark, name, tempfile.mkdtemp(prefix="probity-db-"))
    return name


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _archive(member, *lines):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(member, "\n".join(lines).encode("latin-1"))
    return buffer.getvalue()


def test_archives_are_loaded_or_rejected(spark, database):
    good = _archive("cepim.csv", "A;B;C;D;E", '"1";"AÇÃO";"2";"ORGAO";"MOTIVO"')
    files = [("good", good), ("cut", good[:40]), ("page", b"<html>"), ("empty", b""), ("missing", None)]
    files = spark.createDataFrame(files, "path string, content binary")
    loaded = feed_loads.barred_nonprofits(spark, files, database)
    assert _rows(loaded) == [("1", "AÇÃO", "2", "ORGAO", "MOTIVO")]
    assert _rows(spark.table(f"{database}.dados_cepim_rejeitados")) == [("cut", "nao_zip"), ("empty", "vazio"), ("missing", "vazio"), ("page", "nao_zip")]


def test_reload_replaces_and_is_logged(spark, database):
    # Made-up agreements.
    first, second = ([("d", json.dumps([{"id": i, "cnpj": "1"} for i in ids]))] for ids in ([1, 2], [3]))
    times = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    for documents, at in zip((first, [*second, ("cut", '[{"id": 4')]), times, strict=True):
        loaded = feed_loads.leniency_agreements(spark, spark.createDataFrame(documents, "path string, body string"), database, at)
    assert [r.id for r in loaded.collect()] == [3]
    assert sorted(r.id for r in spark.table(f"{database}.dados_leniencia__backup").collect()) == [1, 2]
    assert _rows(spark.table(f"{database}.dados_leniencia_rejeitados")) == [("cut", "malformado")]
    log = {r.fonte: (r.dt_atualizacao_carga_anterior, r.dt_atualizacao_carga) for r in spark.table(f"{database}.{sinks.publish.LOAD_LOG}").collect()}
    assert log == {"dados_leniencia": times}


def test_punished_companies_fill_ten_tables(spark, database):
    body = json.dumps([{"id": 7, "valorMulta": "1,00", "pessoa": {"nome": "ALFA", "municipio": {"codigoIBGE": "12"}}}, {"id": 8}])
    tables = feed_loads.punished_companies(spark, spark.createDataFrame([("a", body), ("b", "{")], "path string, body string"), database)
    assert len(tables) == 10
    assert all(sorted(r.id for r in df.collect()) == [7, 8] for df in tables.values())
    assert {r.id: r.cod_ibge for r in spark.table(f"{database}.cnep_pessoa_municipio").collect()} == {7: 12, 8: None}
    assert _rows(spark.table(f"{database}.dados_cnep_rejeitados")) == [("b", "malformado")]


def test_legislators_are_published_together(spark, database):
    # Made-up people.
    detail = {"dados": {"id": 1, "nomeCivil": "ANA D'AVILA", "cpf": "11", "ultimoStatus": {"situacao": "Exercício"}}}
    listing = spark.createDataFrame([("l", json.dumps({"dados": [{"id": 1, "uri": "u1"}, {"id": 2, "uri": "u2"}]}))], "path string, body string")
    details = spark.createDataFrame([("u1", json.dumps(detail)), ("u2", "<html>")], "uri string, body string")
    fields = [""] * 54
    fields[14], fields[17], fields[18], fields[20], fields[53] = "SENADOR", "RUI", "5", "22", "ELEITO"
    archives = spark.createDataFrame([("z", _archive("cand_2018.csv", ";".join(fields)))], "path string, content binary")
    both = feed_loads.legislators(spark, listing, details, archives, database).where("nome IS NOT NULL")
    assert {(r.nome, r.cargo) for r in both.collect()} == {("ANA DAVILA", "Deputado"), ("RUI", "Senador")}
    assert _rows(spark.table(f"{database}.deputados_rejeitados")) == [("u2", "malformado")]


def test_report_records_are_loaded_or_rejected(spark, database):
    # A made-up page: the second record names no penalty.
    text = "00.000.001/0001-00ALFAInidoneidade01/02/201905/02/2019ORG 000.000.002-00BETA sem medida"
    pages = spark.createDataFrame([("r.pdf", 1, text)], "path string, page_no bigint, text string")
    assert [r.nome for r in feed_loads.report_sanctions(spark, pages, database).collect()] == ["ALFA"]
    rejected = spark.table(f"{database}.sancoes_relatorio_rejeitados").collect()
    assert [r.rec for r in rejected] == ["000.000.002-00BETA sem medida"]


def test_exports_of_unknown_kind_are_rejected(spark, database):
    html = "<table><tr><th>#</th></tr><tr><td>1</td><td>Executivo</td></tr></table>"
    exports = spark.createDataFrame([("in/Multas_1_1.xls", html), ("in/Outros_1_1.xls", html), ("in/Multas_2_1.xls", "")], "path string, html string")
    assert [(r.TIPO_MEDIDA, r.PODER) for r in feed_loads.html_sanctions(spark, exports, database).collect()] == [("Multas", "Executivo")]
    assert _rows(spark.table(f"{database}.sancoes_html_rejeitados")) == [("in/Multas_2_1.xls", "vazio"), ("in/Outros_1_1.xls", "tipo_desconhecido")]
