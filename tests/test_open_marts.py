"""Marts whose output is defined by purpose: partner network, scorecard, contract items, price
agreements, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from probity import runs
from probity.plans import bidding, contracts, registry
from tests.test_edge_cases import FORNECEDOR, PESSOA, T, supplier

AS_OF = dt.datetime(2020, 6, 15)


def _person(pid, kind, num, owner, link, name, spouse=None, unlinked=None):
    return (pid, kind, num, name, owner, link, None, None, None, Decimal("10.5000"), None, None, None, None, unlinked,
            spouse, None)


def test_partner_network_node_kinds(spark):
    pessoa = spark.createDataFrame([
        _person(1, 2, "11", 100, 1, "COMPANY"),                # principal of company supplier 100
        _person(2, 1, "22", 100, 3, "PARTNER", spouse="SPOUSE"),  # partner of 100, married
        _person(3, 1, "33", 200, 1, "SOLE"),                   # principal of individual supplier 200
        _person(4, 1, "44", 200, 4, "DIRECTOR", spouse="WIFE"),   # director under the individual supplier
        _person(5, 1, "55", 100, 3, "GONE", unlinked=T(2019, 1, 1)),  # unlinked: no node
    ], PESSOA)
    fornecedor = spark.createDataFrame([supplier(100, 1, 2, "11"), supplier(200, 3, 1, "33")], FORNECEDOR)
    nodes = registry.partner_network(pessoa, fornecedor).collect()
    kinds = {(r.grupo, r.socio) for r in nodes}
    assert ("Sócio", "00000000022") in kinds
    assert ("Dirigente", "00000000044") in kinds
    assert ("Fornecedor", "00000000022") in kinds       # partner pointing at the company's principal
    assert ("Conjuge", "00000000044") in kinds          # spouse under an individual supplier
    assert ("Fornecedor do Conjuge", "00000000022") in kinds
    assert not any(r.socio == "00000000055" for r in nodes)
    supplier_node = [r for r in nodes if r.grupo == "Fornecedor" and r.socio == "00000000022"][0]
    assert (supplier_node.id_socio, supplier_node.no_socio, supplier_node.tp_socio) == ("1", "COMPANY", 2)
    assert len(nodes) == len({tuple(r) for r in nodes})


def test_partner_network_uses_the_registered_person(spark):
    pessoa = spark.createDataFrame([
        _person(1, 2, "11", 100, 1, "COMPANY"),
        _person(6, 2, "66", 100, 8, "OTHER PRINCIPAL"),
        _person(7, 1, "77", 100, 3, "LEFT", unlinked=T(2019, 1, 1), spouse="STILL LINKED"),
        _person(8, 1, "88", 100, None, "NO CODE"),
    ], PESSOA)
    nodes = registry.partner_network(pessoa, spark.createDataFrame([supplier(100, 1, 2, "11")], FORNECEDOR)).collect()
    assert {r.no_socio for r in nodes if r.grupo.startswith("Fornecedor")} == {"COMPANY"}
    assert [r.grupo for r in nodes if r.socio == "00000000077"] == ["Fornecedor do Conjuge"]
    assert [r.grupo for r in nodes if r.socio == "00000000088"] == ["Fornecedor"]


def test_scorecard_one_row_per_supplier(spark, sf001):
    card = runs.run_supplier_scorecard(spark, sf001)
    rows = card.collect()
    ids = [r.id_fornecedor for r in rows]
    assert len(ids) == len(set(ids)) > 0
    for r in rows[:200]:
        icons = [getattr(r, f"icone_{o}") for o in range(1, 7)]
        assert r.sinais_de_risco == sum(1 for i in icons if i == 0)


def test_contract_items_inner_joins(spark):
    items = spark.createDataFrame([(1, 10, 100, 7, 1, 1, Decimal("5")), (2, 10, 101, 8, 1, 1, Decimal("6")),
                                   (3, 99, 100, 7, 1, 1, Decimal("7"))],
                                  "id_itct_item_contrato bigint, id_cntr_contrato bigint, id_itcp_item_compra bigint, "
                                  "id_itcp_tp_cod_mat_serv bigint, qt_itct_itens_contrato int, qt_itct_contratada int, "
                                  "vl_itct_contratado decimal(18,2)")
    keys = spark.createDataFrame([(1, "K1"), (2, "K2"), (3, "K3")], "id_itct_item_contrato bigint, "
                                 "ch_itct_item_contrato_edit string")
    descr = spark.createDataFrame([(100, "Cadeira"), (101, "Limpeza")], "id_itcp_item_compra bigint, "
                                  "ds_itcp_item_compra string")
    classes = spark.createDataFrame([(7, 1)], "id_itcp_tp_cod_mat_serv bigint, id_itcp_tp_material_servico int")
    contrato = spark.createDataFrame([(10,)], "id_cntr_contrato bigint")
    joined = contracts.contract_items(items, keys, descr, classes, contrato)
    rows = joined.collect()
    # Item 2 has no classification and item 3 no known contract: both drop out.
    assert [(r.id_itct_item_contrato, r.ch_item_contrato_edit, r.no_item_contrato, r.no_tp_material_servico)
            for r in rows] == [(1, "K1", "Cadeira", "Material")]
    # No side is gathered in the driver, whatever its size seems to be.
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_price_agreement_counts(spark):
    suppliers = spark.createDataFrame([("9", 1), ("9", 2), ("9", 3), ("8", 4)], "identificacao string, "
                                      "codigoitematasrp bigint")
    items = spark.createDataFrame([(1, 50, T(2021, 1, 1)), (2, 50, T(2021, 1, 1)), (3, None, T(2021, 1, 1)),
                                   (4, 51, T(2019, 1, 1))],
                                  "codigoitematasrp bigint, codigolicitacaosrp bigint, datafimvigenciaata timestamp_ntz")
    got = {(r.id_fornecedor, r.ordem): r.valor for r in bidding.price_agreement_counts(suppliers, items, AS_OF).collect()}
    # Tender codes are counted, not de-duplicated; a null code does not count; no zero rows.
    assert got == {("9", 7): "2", ("8", 8): "1"}
