"""Bidding marts: purchase summary, bid history, appeal and disqualification ratios, yearly
awards, top suppliers, approximate counts, key bands and price-agreement counts.

``item_fornecedor`` holds bids: one supplier's offer on one tender item, with the awarded value
(positive when won, 0 when lost, null when pending). One supplier can hold a large share of all
bids, so every aggregate here combines map-side before its shuffle; the distinct counts shuffle
on (supplier, counted value), which spreads a hot supplier over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probity import codes
from probity.codes import DEFAULT_AS_OF
from probity.functions import as_of_literal, ratio_text
from probity.operators import as_indicator, exact_small_distinct, key_bands, unpivot_metrics

SUPPLIER = "id_frnd_fornecedor_compra"
TENDER = "id_cmpr_compra"
ITEM = "id_itcp_item_compra"
AWARD = "vl_preco_total_homolog"

# Distinct counts below this are recounted exactly by the approximate summaries.
EXACT_BELOW = 100


def purchase_summary(bids: DataFrame) -> DataFrame:
    """Per supplier: distinct tenders and items bid on, those with a positive award, and the total award.

    Computed over the whole table at once; repeated bids add to the total again. Each bid becomes
    three entries -- its tender, its item (each with whether the bid won) and its award -- grouped
    on (supplier, kind, value): one row per distinct tender or item of a supplier remembers whether
    any of its bids won, so the won counts need no extra distinct pass. The grouping spreads a
    supplier with very many bids over many tasks, and the per-supplier fold that follows is
    combined map-side.
    """
    won = F.coalesce(F.col(AWARD) > 0, F.lit(False))
    entries = F.array(
        F.struct(F.lit(0).alias("kind"), F.col(TENDER).alias("value"), won.alias("won"),
                 F.lit(None).cast(bids.schema[AWARD].dataType).alias("award")),
        F.struct(F.lit(1).alias("kind"), F.col(ITEM).alias("value"), won.alias("won"),
                 F.lit(None).cast(bids.schema[AWARD].dataType).alias("award")),
        F.struct(F.lit(2).alias("kind"), F.lit(None).cast(bids.schema[TENDER].dataType).alias("value"),
                 F.lit(False).alias("won"), F.col(AWARD).alias("award")))
    spread = (bids.where(F.col(SUPPLIER).isNotNull())
              .select(F.col(SUPPLIER).alias("id_fornecedor"), F.inline(entries))
              .where((F.col("kind") == 2) | F.col("value").isNotNull())
              .groupBy("id_fornecedor", "kind", "value")
              .agg(F.max("won").alias("won"), F.sum("award").alias("award")))
    kind = F.col("kind")
    return spread.groupBy("id_fornecedor").agg(
        F.count_if(kind == 0).alias("qtd_compra"),
        F.count_if(kind == 1).alias("qtd_item_compra"),
        F.count_if((kind == 0) & F.col("won")).alias("qtd_compra_homolog"),
        F.count_if((kind == 1) & F.col("won")).alias("qtd_item_compra_homolog"),
        F.sum(F.when(kind == 2, F.col("award"))).cast("decimal(28,2)").alias("valor_homologado"))


PURCHASE_SUMMARY_SQL = """
SELECT id_frnd_fornecedor_compra AS id_fornecedor,
       count(DISTINCT id_cmpr_compra) AS qtd_compra,
       count(DISTINCT id_itcp_item_compra) AS qtd_item_compra,
       count(DISTINCT CASE WHEN vl_preco_total_homolog > 0 THEN id_cmpr_compra END) AS qtd_compra_homolog,
       count(DISTINCT CASE WHEN vl_preco_total_homolog > 0 THEN id_itcp_item_compra END) AS qtd_item_compra_homolog,
       CAST(sum(vl_preco_total_homolog) AS DECIMAL(28,2)) AS valor_homologado
FROM item_fornecedor
WHERE id_frnd_fornecedor_compra IS NOT NULL
GROUP BY id_frnd_fornecedor_compra
"""


def bid_history(summary: DataFrame) -> DataFrame:
    """The purchase summary in long form: ordinals 1-4 are tenders entered and won, items entered and won."""
    metrics = {"qtd_compra": codes.HIST_TENDERS, "qtd_compra_homolog": codes.HIST_TENDERS_WON,
               "qtd_item_compra": codes.HIST_ITEMS, "qtd_item_compra_homolog": codes.HIST_ITEMS_WON}
    counts = summary.select("id_fornecedor", *[F.col(c).cast("string").alias(c) for c in metrics])
    long = unpivot_metrics(counts, ["id_fornecedor"], metrics)
    return long.select("id_fornecedor", "ordem", "valor", F.lit(1).alias("status"))


BID_HISTORY_SQL = f"""
WITH s AS ({PURCHASE_SUMMARY_SQL})
SELECT id_fornecedor, 1 AS ordem, CAST(qtd_compra AS VARCHAR) AS valor, 1 AS status FROM s
UNION ALL SELECT id_fornecedor, 2, CAST(qtd_compra_homolog AS VARCHAR), 1 FROM s
UNION ALL SELECT id_fornecedor, 3, CAST(qtd_item_compra AS VARCHAR), 1 FROM s
UNION ALL SELECT id_fornecedor, 4, CAST(qtd_item_compra_homolog AS VARCHAR), 1 FROM s
"""


def appeal_ratio(appeals: DataFrame, proposal_items: DataFrame, fan_out: bool = True) -> DataFrame:
    """Behaviour ordinal 1: text 'distinct appeals / items' per bidder tax id with at least one appeal.

    By default the denominator is items times appeal rows, as the published mart computes it
    after joining appeals to items; ``fan_out=False`` gives the plain item count.
    """
    per_appeals = (appeals.where(F.col("cnpj_empresa").isNotNull())
                   .groupBy(F.col("cnpj_empresa").alias("id_fornecedor"))
                   .agg(F.count_distinct("re_cod").alias("a"), F.count(F.lit(1)).alias("r")))
    per_items = (proposal_items.where(F.col("prp_cnpj").isNotNull())
                 .groupBy(F.col("prp_cnpj").alias("id_fornecedor")).agg(F.count(F.lit(1)).alias("i")))
    joined = per_appeals.join(per_items, "id_fornecedor").where((F.col("a") > 0) & (F.col("i") > 0))
    denominator = F.col("i") * F.col("r") if fan_out else F.col("i")
    return as_indicator(joined, codes.BEH_APPEALS, ratio_text("a", denominator))


APPEAL_RATIO_SQL = """
SELECT r.c AS id_fornecedor, 1 AS ordem, CAST(r.a AS VARCHAR) || ' / ' || CAST(p.i * r.r AS VARCHAR) AS valor,
       1 AS status
FROM (SELECT cnpj_empresa AS c, count(DISTINCT re_cod) AS a, count(*) AS r FROM recurso
      WHERE cnpj_empresa IS NOT NULL GROUP BY cnpj_empresa) r
JOIN (SELECT prp_cnpj AS c, count(*) AS i FROM proposta_item WHERE prp_cnpj IS NOT NULL GROUP BY prp_cnpj) p
  ON p.c = r.c
WHERE r.a > 0 AND p.i > 0
"""


def disqualification_ratio(proposal_items: DataFrame) -> DataFrame:
    """Behaviour ordinal 2: 'distinct disqualifications / distinct items bid on' per bidder tax id."""
    counts = (proposal_items.where(F.col("prp_cnpj").isNotNull() & (F.col("prp_cnpj") != ""))
              .groupBy(F.col("prp_cnpj").alias("id_fornecedor"))
              .agg(F.count_distinct("spp_cod").alias("d"), F.count_distinct("ipp_cod").alias("i")))
    return as_indicator(counts, codes.BEH_DISQUALIFICATIONS, ratio_text("d", "i"))


DISQUALIFICATION_RATIO_SQL = """
SELECT prp_cnpj AS id_fornecedor, 2 AS ordem,
       CAST(count(DISTINCT spp_cod) AS VARCHAR) || ' / ' || CAST(count(DISTINCT ipp_cod) AS VARCHAR) AS valor,
       1 AS status
FROM proposta_item WHERE prp_cnpj IS NOT NULL AND prp_cnpj <> ''
GROUP BY prp_cnpj
"""


def supplier_awards_by_year(bids: DataFrame) -> DataFrame:
    """Per supplier and proposal year: bids placed, bids won and total awarded value (0 when none)."""
    return (bids.where(F.col(SUPPLIER).isNotNull())
            .groupBy(F.col(SUPPLIER).alias("id_fornecedor"), F.year("dt_proposta").alias("ano"))
            .agg(F.count(F.lit(1)).alias("lances"), F.count_if(F.col(AWARD) > 0).alias("ganhos"),
                 F.coalesce(F.sum(AWARD), F.lit(0)).cast("decimal(28,2)").alias("valor")))


SUPPLIER_AWARDS_BY_YEAR_SQL = """
SELECT id_frnd_fornecedor_compra AS id_fornecedor, CAST(year(dt_proposta) AS INTEGER) AS ano,
       count(*) AS lances, count(*) FILTER (WHERE vl_preco_total_homolog > 0) AS ganhos,
       CAST(coalesce(sum(vl_preco_total_homolog), 0) AS DECIMAL(28,2)) AS valor
FROM item_fornecedor WHERE id_frnd_fornecedor_compra IS NOT NULL
GROUP BY id_frnd_fornecedor_compra, year(dt_proposta)
"""


def top_suppliers_by_awarded_value(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` suppliers with the largest total award, ties by id; ``posicao`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per
    partition, so only k rows ever meet in one task.
    """
    top = (summary.where(F.col("valor_homologado").isNotNull())
           .orderBy(F.col("valor_homologado").desc(), F.col("id_fornecedor").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("valor_homologado").desc(), F.col("id_fornecedor").asc()))
    return top.select(rank.cast("int").alias("posicao"), "id_fornecedor", "valor_homologado")


TOP_SUPPLIERS_BY_AWARDED_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY valor_homologado DESC, id_fornecedor ASC) AS INTEGER) AS posicao,
       id_fornecedor, valor_homologado
FROM ({PURCHASE_SUMMARY_SQL}) s WHERE valor_homologado IS NOT NULL
ORDER BY valor_homologado DESC, id_fornecedor ASC LIMIT 100
"""


def approx_purchase_summary(bids: DataFrame, precision: int = 18) -> DataFrame:
    """The purchase summary with HyperLogLog distinct counts (exact below 100); the total is exact.

    The sketch keeps at most ``2**precision`` registers per supplier and count, so a supplier with
    a very large bid volume ships a bounded number of rows per task instead of all its values.
    """
    won = F.col(AWARD) > 0
    b = bids.where(F.col(SUPPLIER).isNotNull()).withColumnRenamed(SUPPLIER, "id_fornecedor")
    # The won counts are subsets of the tender and item counts and share their registers.
    counts = exact_small_distinct(b, ["id_fornecedor"], {"qtd_compra": F.col(TENDER), "qtd_item_compra": F.col(ITEM)},
                                  threshold=EXACT_BELOW + EXACT_BELOW // 2, precision=precision,
                                  subsets={"qtd_compra_homolog": ("qtd_compra", won),
                                           "qtd_item_compra_homolog": ("qtd_item_compra", won)})
    totals = b.groupBy("id_fornecedor").agg(F.sum(AWARD).cast("decimal(28,2)").alias("valor_homologado"))
    return counts.join(totals, "id_fornecedor")


def approx_bidders_per_tender(bids: DataFrame, precision: int = 18) -> DataFrame:
    """Per tender: estimated distinct non-null bidders (exact below 100); 0 for only-null bidders."""
    return exact_small_distinct(bids, [TENDER], {"licitantes": F.col(SUPPLIER)},
                                threshold=EXACT_BELOW + EXACT_BELOW // 2, precision=precision)


def item_key_bands(bids: DataFrame, width: int = 500_000) -> DataFrame:
    """Occupied bands of purchase-item ids with inclusive bounds, for banded extraction."""
    return key_bands(bids, ITEM, width)


ITEM_KEY_BANDS_SQL = """
SELECT DISTINCT CAST(floor(id_itcp_item_compra / 500000) AS BIGINT) AS band,
       CAST(floor(id_itcp_item_compra / 500000) * 500000 AS BIGINT) AS lo,
       CAST(floor(id_itcp_item_compra / 500000) * 500000 + 499999 AS BIGINT) AS hi
FROM item_fornecedor WHERE id_itcp_item_compra IS NOT NULL
"""


def price_agreement_counts(agreement_suppliers: DataFrame, agreement_items: DataFrame,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """History ordinals 7 and 8: per supplier, price-agreement items in force and expired at ``as_of``.

    ``agreement_suppliers(identificacao, codigoitematasrp)`` names each item's supplier and
    ``agreement_items(codigoitematasrp, codigolicitacaosrp, datafimvigenciaata)`` the item's
    tender and end of validity. Tender codes are counted, not de-duplicated, and suppliers with
    no such item get no row.
    """
    at = as_of_literal(as_of)
    joined = agreement_suppliers.join(agreement_items, "codigoitematasrp")
    counts = joined.groupBy(F.col("identificacao").alias("id_fornecedor")).agg(
        F.count(F.when(F.col("datafimvigenciaata") >= at, F.col("codigolicitacaosrp"))).alias("vigentes"),
        F.count(F.when(F.col("datafimvigenciaata") < at, F.col("codigolicitacaosrp"))).alias("vencidas"))
    active = as_indicator(counts.where(F.col("vigentes") > 0), codes.HIST_ACTIVE_AGREEMENTS,
                          F.col("vigentes").cast("string"))
    expired = as_indicator(counts.where(F.col("vencidas") > 0), codes.HIST_EXPIRED_AGREEMENTS,
                           F.col("vencidas").cast("string"))
    return active.unionByName(expired)
