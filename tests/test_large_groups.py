"""Owners with many principals and partners: results stay right, and no step makes rows for all pairs.

All people and companies here are made up.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from probity.plans import  penalties, registry, signals
from tests.test_edge_cases import  PESSOA, T, person, supplier

PRINCIPALS, PARTNERS = 60, 200


def cnpj(k: int) -> str:
    return f"{k:014d}"


@pytest.fixture(scope="module")
def people(spark):
    """Owner 1 has many of both, and shares its partner 1000 with owner 2 and 1001 with supplier 1 alone."""
    rows = [person(k, 2, str(k), 1, 1) for k in range(1, PRINCIPALS + 1)]
    rows += [person(1000 + k, 1, str(1000 + k), 1, 3) for k in range(PARTNERS)]
    rows += [person(5000, 2, "500", 2, 1), person(5001, 1, "1000", 2, 3), person(5002, 2, "1", 3, 8), person(5003, 1, "1001", 3, 4),
             person(5004, 2, "501", 4, 1)]
    return spark.createDataFrame(rows, PESSOA).cache()


def most_rows(df) -> int:
    """Runs ``df`` and returns the largest number of rows that one of its steps made."""
    df.collect()

    def most(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            below = [node.executedPlan()]
        elif kind.endswith("QueryStageExec"):
            below = [node.plan()]
        else:
            below = [node.children().apply(i) for i in range(node.children().size())]
        rows = node.metrics().get("numOutputRows")
        return max([rows.get().value() if rows.isDefined() else 0, *map(most, below)])

    return most(df._jdf.queryExecution().executedPlan())


def postings(spark):
    """All partners of owner 1 are civil servants."""
    return spark.createDataFrame([(str(1000 + p), "S", "L", "C", datetime(2020, 1, 1)) for p in range(PARTNERS)],
                                 "num_cpf string, nom_nome string, dsc_lotacao string, dsc_cargo_funcao string, dt_consulta timestamp_ntz")


def test_servants_are_listed_once_per_owner(spark, people):
    detail = registry.servant_partner_detail(people, postings(spark))
    servants = ", ".join(f"{1000 + p:011d}" for p in range(PARTNERS))
    assert {tuple(r) for r in detail.collect()} == {(cnpj(k), servants) for k in range(1, PRINCIPALS + 1)} | {(cnpj(500), "00000001000")}
    assert most_rows(detail) < PRINCIPALS * PARTNERS / 10


def test_partner_penalties_are_summed_per_owner(spark, people):
    found = spark.createDataFrame([(f"{1000 + p:011d}", T(2021, 1, 1)) for p in range(PARTNERS)] + [(cnpj(501), T(2019, 1, 1))],
                                  "id_fornecedor string, dt_final timestamp_ntz")
    counts = penalties.partner_penalty_counts(people, found, T(2020, 6, 15))
    expected = {(cnpj(k), PARTNERS + (k == 1), 0) for k in range(1, PRINCIPALS + 1)} | {(cnpj(500), 1, 0), (cnpj(501), 0, 1)}
    assert {tuple(r) for r in counts.collect()} == expected
    assert most_rows(counts) < PRINCIPALS * PARTNERS / 10


def test_debarment_distance_keeps_no_pairs(spark, people):
    kept = []
    debarred = spark.createDataFrame([(cnpj(500), date(2020, 1, 1), None)], "documento string, data_inicio date, data_final date")
    reached = signals.debarment_distance(people, debarred, lambda frame, name: kept.append(frame.count()) or frame.localCheckpoint())
    assert {tuple(r) for r in reached.collect()} == {(cnpj(500), 0, cnpj(500))} | {(cnpj(k), 1, cnpj(500)) for k in range(1, PRINCIPALS + 1)}
    assert max(kept) < PRINCIPALS * PARTNERS / 10
