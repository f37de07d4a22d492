"""Accuracy of the approximate counts, and the shape of the physical plans."""

from pyspark.sql import functions as F

from probity import runs
from probity.operators import exact_small_distinct
from probity.plans import bidding, feeds
from probity.tables import read_table


def test_approx_summary_accuracy(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    exact = {r.id_fornecedor: r for r in bidding.purchase_summary(bids).collect()}
    approx = {r.id_fornecedor: r for r in bidding.approx_purchase_summary(bids).collect()}
    assert exact.keys() == approx.keys()
    cols = ["qtd_compra", "qtd_item_compra", "qtd_compra_homolog", "qtd_item_compra_homolog"]
    within2 = total = 0
    for k, e in exact.items():
        a = approx[k]
        assert a.valor_homologado == e.valor_homologado
        for c in cols:
            ev, av = getattr(e, c), getattr(a, c)
            if ev < 100:
                assert av == ev
            assert abs(av - ev) <= 0.05 * ev
            total += 1
            within2 += abs(av - ev) <= 0.02 * ev
    assert within2 >= 0.95 * total


def test_approx_bidders_exact_when_small(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    got = {r.id_cmpr_compra: r.licitantes for r in bidding.approx_bidders_per_tender(bids).collect()}
    exact = {r.id_cmpr_compra: r.n for r in bids.groupBy("id_cmpr_compra").agg(
        {"id_frnd_fornecedor_compra": "count"}).withColumnRenamed("count(id_frnd_fornecedor_compra)", "n")
        .collect()}
    assert got.keys() == exact.keys()
    distinct = {r.id_cmpr_compra: r.n for r in bids.selectExpr(
        "id_cmpr_compra", "id_frnd_fornecedor_compra").distinct().groupBy("id_cmpr_compra").agg(
        {"id_frnd_fornecedor_compra": "count"}).withColumnRenamed("count(id_frnd_fornecedor_compra)", "n").collect()}
    for k, v in distinct.items():
        if v < 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def _groups(spark, sizes):
    """Group i holds sizes[i] distinct values, each twice, and a null every third row."""
    parts = [spark.range(0, 2 * n).select(F.lit(i).alias("g"), (F.col("id") % n).alias("v"),
                                          F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % n).alias("w"))
             for i, n in enumerate(sizes)]
    df = parts[0]
    for part in parts[1:]:
        df = df.unionByName(part)
    exact = {r.g: (r.a, r.b) for r in df.groupBy("g").agg(F.count_distinct("v").alias("a"),
                                                           F.count_distinct("w").alias("b")).collect()}
    return df, exact


def test_sketch_recounts_small_groups_with_shared_registers(spark):
    # Sixteen registers: every group above a handful of values shares a register.
    df, exact = _groups(spark, [1, 2, 3, 7, 16, 17, 40, 99, 120])
    nulls_only = spark.createDataFrame([(50, None, None)], "g int, v bigint, w bigint")
    got = {r.g: (r.a, r.b) for r in exact_small_distinct(df.unionByName(nulls_only), ["g"],
                                                         {"a": F.col("v"), "b": F.col("w")},
                                                         threshold=150, precision=4).collect()}
    assert got.pop(50) == (0.0, 0.0)
    assert got == {g: (float(a), float(b)) for g, (a, b) in exact.items()}


def test_sketch_estimates_large_groups(spark):
    # 1024 registers: linear counting up to about 5000 values, the HyperLogLog estimate above.
    df, exact = _groups(spark, [60, 3000, 6000, 40000])
    got = {r.g: (r.a, r.b) for r in exact_small_distinct(df, ["g"], {"a": F.col("v"), "b": F.col("w")},
                                                         threshold=150, precision=10).collect()}
    assert got[0] == (60.0, 40.0)
    for g, (a, b) in exact.items():
        assert abs(got[g][0] - a) <= 0.15 * a and abs(got[g][1] - b) <= 0.15 * b, (g, got[g], a, b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MARTS = ["supplier_master", "supplier_partners", "supplier_penalties", "indicator_impediment",
         "partner_penalty_counts", "supplier_contracts", "purchase_summary", "appeal_ratio",
         "contracts_signed_while_blocked", "shared_partner_suppliers", "debarred_with_active_contracts"]


def test_marts_have_no_cartesian_product_or_python(spark, sf001):
    for name in MARTS:
        plan = _plan(getattr(runs, f"run_{name}")(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fixed_width_parse_does_not_shuffle(spark, sf001):
    lines = read_table(spark, sf001, "receita_linha")
    for df in (feeds.registry_companies(lines), feeds.registry_partners(lines)):
        plan = _plan(df)
        assert "Exchange" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(runs.run_active_contracts(spark, sf001))
    assert "PushedFilters: [IsNotNull(id_frnd_fornecedor)" in plan or "IsNotNull(id_frnd_fornecedor)" in plan
    scan = _plan(runs.run_supplier_master(spark, sf001))
    assert "PushedFilters" in scan and "tp_vinculo_fornecedor" in scan
    assert "nom_conjuge" not in scan  # an unused column is pruned from the read schema


def test_summary_and_scorecard_plan_shapes(spark, sf001):
    # The summary folds its four distinct counts into one grouping (no row expansion per count),
    # and the scorecard combines its parts by one grouping (no chain of full outer joins).
    summary = _plan(runs.run_purchase_summary(spark, sf001))
    assert "Expand" not in summary
    card = _plan(runs.run_supplier_scorecard(spark, sf001))
    assert "FullOuter" not in card


def test_sketch_subsets_share_registers(spark):
    df, _ = _groups(spark, [3, 40, 120, 6000])
    even = F.col("v") % 2 == 0
    exact = {r.g: (r.a, r.e) for r in df.groupBy("g").agg(
        F.count_distinct("v").alias("a"), F.count_distinct(F.when(even, F.col("v"))).alias("e")).collect()}
    for precision, tolerance in ((4, None), (10, 0.15)):
        got = {r.g: (r.a, r.e) for r in exact_small_distinct(df, ["g"], {"a": F.col("v")}, threshold=150,
                                                             precision=precision, subsets={"e": ("a", even)}).collect()}
        for g, (a, e) in exact.items():
            if a < 150:
                assert got[g] == (float(a), float(e)), (precision, g)
            elif tolerance is not None:  # sixteen registers only settle small groups
                assert abs(got[g][0] - a) <= tolerance * a and abs(got[g][1] - e) <= tolerance * e, (g, got[g])


def test_contracts_are_read_once(spark, sf001):
    assert _plan(runs.run_supplier_contracts(spark, sf001)).count("contrato.parquet") == 1
