"""Warning signs on made-up rows: chains of partners, periods that touch, medians of hot groups, rivals."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

from probity import runs
from probity.plans import  signals
from tests.test_edge_cases import BIDS, T

SANCTIONS = "lista string, id_fornecedor string, tipo string, inicio date, fim date"


def test_periods_join_only_without_a_free_day(spark):
    day = lambda k: None if k is None else dt.date(2020, 1, 1) + dt.timedelta(k)
    rows = [("a", 0, 9), ("a", 2, 3), ("a", 10, 12), ("a", 14, 14), ("a", 20, None), ("a", 30, 31), ("b", 0, None), ("b", 5, 6), ("c", 5, 5)]
    frame = spark.createDataFrame([("x", i, "t", day(a), day(b)) for i, a, b in rows], SANCTIONS).repartition(4)
    got = {tuple(r) for r in signals.sanction_periods(frame).collect()}
    assert got == {("a", day(0), day(12), 3), ("a", day(14), day(14), 1), ("a", day(20), None, 2), ("b", day(0), None, 2), ("c", day(5), day(5), 1)}


def test_medians_of_large_and_small_groups(spark):
    """One group holds most items, a third of them at one price."""
    draw = random.Random(6)
    prices = [(1, 2020, draw.choice([5.0, draw.lognormvariate(1, 2), draw.random() * 1e-4])) for _ in range(3000)]
    prices += [(k, 2021, draw.choice([1.0, 2.0, 1e12, 3.5])) for k in range(40) for _ in range(draw.randint(1, 6))]
    groups = defaultdict(list)
    for code, year, price in prices:
        groups[code, year].append(price)
    frame = spark.createDataFrame(prices, "codigo bigint, ano int, preco double").repartition(5)
    got = {(r.codigo, r.ano): (r.itens, r.mediana) for r in signals.median_prices(frame).collect()}
    assert got == {key: (len(group), statistics.median(group)) for key, group in groups.items()}


def test_rival_that_wins_most(spark):
    bid = lambda n, who, item, won: (n, who, item % 3, item, None if won is None else Decimal(won), T(2020, 1, 1))
    rows = [("L", 1, 0), ("L", 2, None), ("L", 3, 0), ("L", 4, 0), ("L", 4, 0), ("B", 1, 5), ("A", 2, 5), ("B", 3, 1), ("A", 3, 1), ("A", 4, 0), ("N", 9, 0), (None, 4, 7)]
    frame = spark.createDataFrame([bid(n, *r) for n, r in enumerate(rows)], BIDS)
    got = {tuple(r) for r in signals.never_winning_bidders(frame).collect()}
    # A and B win two of L's items each; the smaller id is named. Nobody wins the item of N.
    assert got == {("L", 3, 4, 2, "A", 2), ("N", 1, 1, 0, None, 0)}
