"""Exact duplicates against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from probity.llm import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, code int"


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [exact_duplicates.PRINT_BITS, 3])
def test_equals_grouping(spark, bits):
    """With 3 bits, fingerprints of different texts collide all the time."""
    texts = ["a", "a ", "A", None, "", "é", "é", "long " * 50_000, "long " * 50_000 + "x"]
    rows = [(k, texts[k * k % len(texts)]) for k in range(60)] + [(k, "copy") for k in range(100, 400)]
    rows += [(7, "same row"), (7, "same row"), (None, "copy"), (None, "nobody"), (None, "nobody"), (500, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, exact_duplicates.find(docs, bits).collect()), key=str) == grouped(rows)


def test_empty_table(spark):
    assert exact_duplicates.find(spark.createDataFrame([], SCHEMA)).collect() == []


def test_codes_are_exact_and_short():
    draw = np.random.default_rng(5)
    for count in (1, 2, 10_000):
        values = np.unique(draw.integers(0, 2**48, count))
        code = exact_duplicates.golomb_encode(values)
        assert np.array_equal(exact_duplicates.golomb_decode(code), values)
    assert len(code) * 8 < 37 * len(values)  # a gap takes 34.7 bits on average, at the least about 36 with the coding's loss
    dense = np.arange(100)
    assert np.array_equal(exact_duplicates.golomb_decode(exact_duplicates.golomb_encode(dense)), dense)
