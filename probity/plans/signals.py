"""Further warning signs: continuous sanctioned periods, distance to debarred suppliers, bidders that
never win, contract prices far from the median, and differences from the company registry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probity.codes import DEFAULT_AS_OF
from probity.functions import plain_name
from probity.functions.dates import as_of_date
from probity.functions.text import PLAIN_NAME_SQL
from probity.operators import union_all
from probity.plans.feeds import COMPANY_REGISTRY_LOAD_SQL, DEBARRED_PARTIES_SQL
from probity.plans.penalties import SUPPLIER_PENALTIES_SQL
from probity.plans.registry import SUPPLIER_MASTER_SQL, partner_groups

# Steps of the price scale on which the middle of a group is looked for, per doubling of the price.
PRICE_STEPS = 64


def single_sanctions(penalties: DataFrame, debarred: DataFrame) -> DataFrame:
    """Registry penalties and debarment-list rows as distinct (lista, id_fornecedor, tipo, inicio, fim).

    Left out: ids that are not all digits (masked ones), missing starts, and ends before the start.
    """
    both = penalties.select(F.lit("cadastro").alias("lista"), "id_fornecedor", "tipo", F.to_date("dt_inicio").alias("inicio"),
                            F.to_date("dt_final").alias("fim")).unionByName(debarred.select(
        F.lit("impedidos").alias("lista"), F.col("documento").alias("id_fornecedor"), F.col("tipo_sancao").alias("tipo"),
        F.col("data_inicio").alias("inicio"), F.col("data_final").alias("fim")))
    return both.where(F.col("id_fornecedor").rlike("^[0-9]+$") & F.col("inicio").isNotNull()
                      & (F.col("fim").isNull() | (F.col("fim") >= F.col("inicio")))).distinct()


def sanction_periods(sanctions: DataFrame) -> DataFrame:
    """Each party's continuous periods under any sanction; a null end is open.

    Sanctions that share a day, or follow each other without a free day, make one period. A party's
    sanctions are gone through in order of their start, remembering only the latest end so far.
    """
    ends = F.coalesce(F.unix_date("fim"), F.lit(2**30))
    ordered = Window.partitionBy("id_fornecedor").orderBy("inicio", F.col("fim").asc_nulls_last(), "lista", "tipo")
    before = F.max("ends").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_date("inicio") > before + 1, F.lit(True)).cast("int")
    periods = (sanctions.withColumn("ends", ends).withColumn("starts", starts)
               .withColumn("period", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return (periods.groupBy("id_fornecedor", "period")
            .agg(F.min("inicio").alias("inicio"), F.when(F.count_if(F.col("fim").isNull()) == 0, F.max("fim")).alias("fim"),
                 F.count(F.lit(1)).alias("sancoes")).drop("period"))


SANCTION_PERIODS_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS lista, id_fornecedor, tipo, CAST(dt_inicio AS DATE) AS inicio, CAST(dt_final AS DATE) AS fim FROM ({SUPPLIER_PENALTIES_SQL}) p
    UNION ALL SELECT 2, documento, tipo_sancao, data_inicio, data_final FROM ({DEBARRED_PARTIES_SQL}) d) u
  WHERE regexp_full_match(id_fornecedor, '[0-9]+') AND inicio IS NOT NULL AND (fim IS NULL OR fim >= inicio)),
-- A period begins where no other sanction covers the start or the day before it.
b AS (SELECT DISTINCT id_fornecedor, inicio FROM s WHERE NOT EXISTS (
  SELECT 1 FROM s o WHERE o.id_fornecedor = s.id_fornecedor AND o.inicio < s.inicio AND (o.fim IS NULL OR o.fim >= s.inicio - 1))),
p AS (SELECT s.*, (SELECT max(b.inicio) FROM b WHERE b.id_fornecedor = s.id_fornecedor AND b.inicio <= s.inicio) AS de FROM s)
SELECT id_fornecedor, de AS inicio, CASE WHEN count(*) = count(fim) THEN max(fim) END AS fim, count(*) AS sancoes
FROM p GROUP BY id_fornecedor, de
"""


def debarment_distance(pessoa: DataFrame, debarred: DataFrame, keep: Callable[[DataFrame, str], DataFrame],
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Suppliers linked to a debarred one by chains of shared partners, with the shortest chain's length.

    The search moves outwards from all debarred suppliers at once, one link a round, over partners and
    groups of suppliers that have the same partners: suppliers are paired neither with each other nor
    with partners. ``keep`` stores each round's result under a name and reads it back, so that a round
    does not repeat the earlier ones.
    """
    at = as_of_date(as_of)
    suppliers, links = partner_groups(pessoa)
    suppliers, links = keep(suppliers, "suppliers"), keep(links, "links")
    listed = debarred.where((F.col("data_inicio") <= at) & (F.col("data_final").isNull() | (F.col("data_final") >= at)))
    reached = keep(suppliers.join(listed.select(F.col("documento").alias("id_fornecedor")), "id_fornecedor", "left_semi"), "0")
    last = reached.groupBy("grupo").agg(F.min("id_fornecedor").alias("origem"))
    groups, distance = None, 0
    while last.limit(1).count():
        distance += 1
        partners = last.join(links, "grupo").groupBy("socio").agg(F.min("origem").alias("origem"))
        last = partners.join(links, "socio").groupBy("grupo").agg(F.min("origem").alias("origem"))
        if groups is not None:
            last = last.join(groups.select("grupo"), "grupo", "left_anti")
        last = keep(last.select("grupo", F.lit(distance).alias("distancia"), "origem"), str(distance))
        groups = last if groups is None else groups.unionByName(last)
    found = reached.select("id_fornecedor", F.lit(0).alias("distancia"), F.col("id_fornecedor").alias("origem"))
    if groups is None:
        return found
    others = suppliers.join(reached.select("id_fornecedor"), "id_fornecedor", "left_anti").join(groups, "grupo")
    return found.unionByName(others.select("id_fornecedor", "distancia", "origem"))


def never_winning_bidders(bids: DataFrame) -> DataFrame:
    """Suppliers that bid but never win, with the rival that wins most of the items they lose.

    Bids are first reduced to one row per item and supplier. Losers then meet only the winners of
    their items, hardly ever more than one an item, not the other bidders.
    """
    entered = (bids.where(F.col("id_frnd_fornecedor_compra").isNotNull())
               .groupBy(F.col("id_frnd_fornecedor_compra").alias("id_fornecedor"), "id_itcp_item_compra", "id_cmpr_compra")
               .agg(F.max(F.coalesce(F.col("vl_preco_total_homolog") > 0, F.lit(False))).alias("venceu")))
    winners = entered.where("venceu").select(F.col("id_fornecedor").alias("vencedor"), "id_itcp_item_compra").distinct()
    losers = entered.join(winners.select(F.col("vencedor").alias("id_fornecedor")).distinct(), "id_fornecedor", "left_anti")
    totals = (losers.select("id_fornecedor", "id_itcp_item_compra").distinct()
              .select("id_fornecedor", F.lit(1).alias("item"), F.lit(0).alias("compra"))
              .unionByName(losers.select("id_fornecedor", "id_cmpr_compra").distinct()
                           .select("id_fornecedor", F.lit(0).alias("item"), F.lit(1).alias("compra")))
              .groupBy("id_fornecedor").agg(F.sum("compra").alias("licitacoes"), F.sum("item").alias("itens")))
    rivals = (losers.select("id_fornecedor", "id_itcp_item_compra").distinct().join(winners, "id_itcp_item_compra")
              .groupBy("id_fornecedor", "vencedor").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("id_fornecedor").agg(F.count(F.lit(1)).alias("vencedores"), F.min(F.struct((-F.col("n")).alias("n"), "vencedor")).alias("maior")))
    return totals.join(rivals, "id_fornecedor", "left").select(
        "id_fornecedor", "licitacoes", "itens", F.coalesce("vencedores", F.lit(0)).alias("vencedores"),
        F.col("maior.vencedor").alias("vencedor"), F.coalesce(-F.col("maior.n"), F.lit(0)).alias("itens_vencedor"))


NEVER_WINNING_BIDDERS_SQL = """
WITH b AS (SELECT id_frnd_fornecedor_compra AS f, id_itcp_item_compra AS i, id_cmpr_compra AS c, vl_preco_total_homolog AS v
           FROM item_fornecedor WHERE id_frnd_fornecedor_compra IS NOT NULL),
w AS (SELECT DISTINCT f AS v, i FROM b WHERE b.v > 0),
l AS (SELECT * FROM b WHERE f NOT IN (SELECT v FROM w)),
r AS (SELECT l.f, w.v, count(DISTINCT l.i) AS n FROM l JOIN w ON w.i = l.i GROUP BY l.f, w.v),
t AS (SELECT f, v, n, count(*) OVER (PARTITION BY f) AS k, row_number() OVER (PARTITION BY f ORDER BY n DESC, v) AS p FROM r)
SELECT l.f AS id_fornecedor, count(DISTINCT l.c) AS licitacoes, count(DISTINCT l.i) AS itens, coalesce(any_value(t.k), 0) AS vencedores,
       any_value(t.v) AS vencedor, coalesce(any_value(t.n), 0) AS itens_vencedor
FROM l LEFT JOIN t ON t.f = l.f AND t.p = 1 GROUP BY l.f
"""


def item_prices(items: DataFrame, contrato: DataFrame) -> DataFrame:
    """Unit price of each contract item with its material or service code and the contract's signing year."""
    preco = F.col("vl_itct_contratado").cast("double") / F.col("qt_itct_contratada")
    return (items.where("id_itcp_tp_cod_mat_serv IS NOT NULL AND qt_itct_contratada > 0 AND vl_itct_contratado > 0")
            .join(contrato.select("id_cntr_contrato", F.year("dt_cntr_ass_cont").alias("ano")), "id_cntr_contrato")
            .select("id_itct_item_contrato", F.col("id_itcp_tp_cod_mat_serv").alias("codigo"), "ano", preco.alias("preco")))


def median_prices(prices: DataFrame) -> DataFrame:
    """codigo, ano, itens and the exact median price of each group.

    Prices are counted on a coarse scale first. Only the steps that hold the middle are then put in
    order, so no task sorts, or holds, a large group.
    """
    step = F.floor(F.log2("preco") * PRICE_STEPS)
    counted = prices.groupBy("codigo", "ano", "preco").agg(F.count(F.lit(1)).alias("n")).withColumn("step", step)
    group = Window.partitionBy("codigo", "ano")
    upto = F.sum("n").over(group.orderBy("step"))
    steps = (counted.groupBy("codigo", "ano", "step").agg(F.sum("n").alias("n")).withColumn("before", upto - F.col("n"))
             .withColumn("itens", F.sum("n").over(group)))
    # Places of the two middle items, the same one if their number is odd.
    low, high = F.floor((F.col("itens") + 1) / 2), F.floor(F.col("itens") / 2) + 1
    middle = steps.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).select("codigo", "ano", "step", "before", "itens")
    place = F.col("before") + F.sum("n").over(Window.partitionBy("codigo", "ano", "step").orderBy("preco"))
    inside = counted.join(middle, ["codigo", "ano", "step"]).withColumn("place", place)
    return (inside.where((F.col("place") >= low) & (F.col("place") - F.col("n") < high)).groupBy("codigo", "ano")
            .agg(F.max("itens").alias("itens"), ((F.min("preco") + F.max("preco")) / 2).alias("mediana")))


def item_price_review(prices: DataFrame, medians: DataFrame) -> DataFrame:
    """Each item's price against the median of its group."""
    return prices.join(medians, ["codigo", "ano"]).select(
        "id_itct_item_contrato", "codigo", "ano", "preco", "itens", "mediana", (F.col("preco") / F.col("mediana")).alias("razao"))


ITEM_PRICE_REVIEW_SQL = """
WITH p AS (
  SELECT i.id_itct_item_contrato, i.id_itcp_tp_cod_mat_serv AS codigo, CAST(year(c.dt_cntr_ass_cont) AS INTEGER) AS ano,
         CAST(i.vl_itct_contratado AS DOUBLE) / i.qt_itct_contratada AS preco
  FROM item_contrato i JOIN contrato c ON c.id_cntr_contrato = i.id_cntr_contrato
  WHERE i.id_itcp_tp_cod_mat_serv IS NOT NULL AND i.qt_itct_contratada > 0 AND i.vl_itct_contratado > 0),
m AS (SELECT codigo, ano, count(*) AS itens, median(preco) AS mediana FROM p GROUP BY codigo, ano)
SELECT p.*, m.itens, m.mediana, p.preco / m.mediana AS razao FROM p JOIN m ON m.codigo = p.codigo AND m.ano = p.ano
"""


def registry_reconciliation(companies: DataFrame, fornecedor: DataFrame, master: DataFrame) -> DataFrame:
    """Company suppliers that the company registry lacks ('ausente'), shows as inactive ('inativa'), or
    knows by another name ('nome') or state ('uf').

    Names and states differ if both sides have some and none is on both. They are compared by
    grouping (supplier, value) over both sides, so many records of one company make no pairs.
    """
    suppliers = fornecedor.where("tp_fornecedor = 2").select(F.col("num_cpf_cnpj").alias("cnpj")).distinct()
    active = suppliers.join(companies.groupBy("cnpj").agg(F.max(F.coalesce(F.col("situacao") == 2, F.lit(False))).alias("ativa")), "cnpj", "left")
    state = active.withColumn("divergencia", F.when(F.col("ativa").isNull(), "ausente").when(~F.col("ativa"), "inativa"))

    def values(frame: DataFrame, name: str, key: str, column: str, listed: bool) -> DataFrame:
        value = plain_name(column) if name == "nome" else F.trim(column)
        return frame.select(F.col(key).alias("cnpj"), F.lit(name).alias("divergencia"), value.alias("valor"),
                            F.lit(listed).alias("listado"), F.lit(not listed).alias("proprio")).where("valor <> ''")

    sides = union_all([values(companies, "nome", "cnpj", "razao_social", True), values(master, "nome", "id_fornecedor", "no_fornecedor", False),
                       values(companies, "uf", "cnpj", "uf", True), values(master, "uf", "id_fornecedor", "uf", False)])
    differ = (sides.groupBy("cnpj", "divergencia", "valor").agg(F.max("listado").alias("listado"), F.max("proprio").alias("proprio"))
              .groupBy("cnpj", "divergencia").agg(F.max("listado").alias("a"), F.max("proprio").alias("b"),
                                                   F.max(F.col("listado") & F.col("proprio")).alias("both"))
              .where("a AND b AND NOT both").join(suppliers, "cnpj", "left_semi"))
    return state.where("divergencia IS NOT NULL").select("cnpj", "divergencia").unionByName(differ.select("cnpj", "divergencia"))


def _differ_sql(name: str, listed: str, own: str) -> str:
    return f"""
SELECT s.cnpj, '{name}' FROM s
WHERE EXISTS (SELECT 1 FROM r WHERE r.cnpj = s.cnpj AND {listed} <> '') AND EXISTS (SELECT 1 FROM m WHERE m.id_fornecedor = s.cnpj AND {own} <> '')
  AND NOT EXISTS (SELECT 1 FROM r JOIN m ON m.id_fornecedor = r.cnpj AND {listed} = {own} AND {own} <> '' WHERE r.cnpj = s.cnpj)"""


REGISTRY_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT num_cpf_cnpj AS cnpj FROM fornecedor WHERE tp_fornecedor = 2),
r AS ({COMPANY_REGISTRY_LOAD_SQL}), m AS ({SUPPLIER_MASTER_SQL})
SELECT cnpj, 'ausente' AS divergencia FROM s WHERE cnpj NOT IN (SELECT cnpj FROM r)
UNION ALL SELECT cnpj, 'inativa' FROM r WHERE cnpj IN (SELECT cnpj FROM s) GROUP BY cnpj HAVING count(*) FILTER (WHERE situacao = 2) = 0
UNION ALL {_differ_sql("nome", PLAIN_NAME_SQL.format(c="r.razao_social"), PLAIN_NAME_SQL.format(c="m.no_fornecedor"))}
UNION ALL {_differ_sql("uf", "trim(r.uf)", "trim(m.uf)")}
"""
