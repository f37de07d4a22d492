"""Properties that hold for any input: results do not depend on partitioning or band width, wins
never exceed entries, and accepted plus rejected lines account for every line read."""

from pyspark.sql import functions as F

from probity.operators import first_per_key
from probity.plans import bidding, feeds, penalties, registry
from probity.tables import read_table
from tests.oracle import multiset


def _layouts(df):
    """The same rows in one partition, in many round-robin partitions and clustered by a column."""
    return [df.coalesce(1), df.repartition(13), df.repartition(5, df.columns[0])]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    occ = read_table(spark, sf001, "ocorrencia")
    fornecedor = read_table(spark, sf001, "fornecedor")
    pessoa = read_table(spark, sf001, "pessoa")
    postings = read_table(spark, sf001, "vinculo_servico_publico")
    summary = multiset(bidding.purchase_summary(bids).collect())
    counts = multiset(penalties.supplier_penalty_counts(
        pessoa, penalties.supplier_penalties(occ, fornecedor)).collect())
    firsts = multiset(registry.first_posting_per_servant(postings).select("num_cpf", "dt_consulta").collect())
    for layout in _layouts(bids):
        assert multiset(bidding.purchase_summary(layout).collect()) == summary
    for layout in _layouts(occ):
        assert multiset(penalties.supplier_penalty_counts(
            pessoa, penalties.supplier_penalties(layout, fornecedor)).collect()) == counts
    for layout in _layouts(postings):
        got = registry.first_posting_per_servant(layout).select("num_cpf", "dt_consulta")
        assert multiset(got.collect()) == firsts


def test_first_per_key_is_deterministic_under_ties(spark):
    # Two rows tie on the order column; the remaining columns break the tie the same way each time.
    rows = [("a", 1, "z"), ("a", 1, "b"), ("a", 2, "a"), ("b", 5, "q")]
    df = spark.createDataFrame(rows, "k string, o int, x string")
    for layout in _layouts(df):
        assert sorted(tuple(r) for r in first_per_key(layout, "k", ["o"]).collect()) == [("a", 1, "b"), ("b", 5, "q")]


def test_wins_never_exceed_entries(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    bad = bidding.purchase_summary(bids).where(
        (F.col("qtd_compra_homolog") > F.col("qtd_compra"))
        | (F.col("qtd_item_compra_homolog") > F.col("qtd_item_compra")))
    assert bad.count() == 0


def test_accepted_plus_rejected_is_every_record(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "receita_linha")
        kind = F.substring("linha", 1, 1)
        companies = lines.where(kind == "1").count()
        partners = lines.where(kind == "2").count()
        rejects = feeds.registry_rejects(lines)
        assert feeds.registry_companies(lines).count() + rejects.where(F.col("registro") == "empresa").count() \
            == companies
        assert feeds.registry_partners(lines).count() + rejects.where(F.col("registro") == "socio").count() \
            == partners
        per_file = feeds.registry_load_counts(lines).agg(F.sum("lidas"), F.sum("rejeitadas")).first()
        assert per_file[0] == lines.count() and per_file[1] == rejects.count()


def test_key_bands_cover_every_id_once(spark, sf001):
    bids = read_table(spark, sf001, "item_fornecedor")
    ids = bids.select("id_itcp_item_compra").where(F.col("id_itcp_item_compra").isNotNull())
    total = ids.count()
    for width in (7, 1000, 500_000, 10_000_000):
        bands = bidding.item_key_bands(bids, width)
        own = ids.withColumn("band", F.floor(F.col("id_itcp_item_compra") / width).cast("bigint"))
        hits = own.join(bands, "band").where(F.col("id_itcp_item_compra").between(F.col("lo"), F.col("hi")))
        assert hits.count() == total, width
        assert bands.count() == own.select("band").distinct().count(), width
        assert bands.where(F.col("hi") - F.col("lo") != width - 1).count() == 0


def test_fixed_width_round_trip(spark):
    import random

    from probity import codes

    # Made-up company records: random digits and names, some fields left blank.
    rng = random.Random(11)
    letters = "ABCDEFGHIJ KLMNOPQRSTUVWXYZ ÁÉÇÃÕÜ"

    def text(width):
        if rng.random() < 0.2:
            return ""
        return "".join(rng.choice(letters) for _ in range(rng.randint(1, width))).strip()

    def digits(width, blank=0.2):
        return "" if rng.random() < blank else "".join(rng.choice("0123456789") for _ in range(width))

    records = []
    for _ in range(300):
        records.append({"cnpj": digits(14, 0), "matriz_filial": digits(1), "razao_social": text(150),
                        "nome_fantasia": text(55), "situacao": digits(2), "data_situacao": digits(8),
                        "data_inicio_atividade": digits(8), "cnae": digits(7), "logradouro": text(60),
                        "numero": digits(6), "bairro": text(50), "cep": digits(8), "uf": text(2),
                        "municipio": text(44), "email": text(40).replace(" ", "") + "@x.org"})
    width = 956
    lines = []
    for i, rec in enumerate(records):
        chars = [" "] * width
        chars[0] = codes.COMPANY_RECORD
        for name, value in rec.items():
            a, _ = codes.COMPANY_LAYOUT[name]
            chars[a:a + len(value)] = value
        lines.append(("made_up.txt", i + 1, "".join(chars)))
    df = spark.createDataFrame(lines, "arquivo string, num_linha bigint, linha string")
    got = multiset(feeds.registry_companies(df).collect())

    def typed(rec):
        return tuple((int(rec[c]) if rec[c] else None) if c in feeds.COMPANY_INT_FIELDS else rec[c]
                     for c in feeds.COMPANY_COLUMNS)

    assert got == multiset(typed(r) for r in records)
    assert feeds.registry_rejects(df).count() == 0
