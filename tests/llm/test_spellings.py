"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest

from probity.llm import spellings


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(uses):
    form, near = {}, {w: [v for v in uses if one_apart(w, v)] for w in uses}
    for word, others in near.items():
        best = min(others, key=lambda v: (-uses[v], v), default=None)
        if best and uses[best] >= 10 * uses[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), uses.get(form.get(w))) for w, n in uses.items()}


@pytest.mark.parametrize("block_letters", [spellings.BLOCK_LETTERS, 60])
def test_equals_all_pairs(spark, block_letters):
    """Random strings, not words; with 60 letters a block, most halves are dealt to several blocks."""
    draw = random.Random(3)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))) for _ in range(500)}
    words |= {"a" * 300, "a" * 301, "b" + "a" * 299, "chain", "chainx", "chainxy", "chainxyz"}
    uses = {w: draw.choice([2, 3, 20, 25, 200]) for w in words} | {"chain": 3, "chainx": 30, "chainxy": 300, "chainxyz": 3000}
    frame = spark.createDataFrame([(w, n, None) for w, n in uses.items()], "word string, n long, form string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.variants(frame, block_letters=block_letters).collect()}
    assert got == plain(uses)
    assert got["chain"][1] == "chainxyz"


def test_index_finds_errors_outside_the_exact_end():
    words = sorted(["house", "horse", "hose", "mouse", "houses", "spouse"])
    who, near = spellings.WordIndex(words).near(["house", "zzzz", "ouse"], np.array([2, 2, 2]))
    found = {(k, words[v]) for k, v in zip(who, near, strict=True)}
    assert found == {(0, "horse"), (0, "mouse"), (2, "house"), (2, "mouse")}


def test_vocabulary(spark):
    docs = spark.createDataFrame([(1, "Straße STRASSEN strassen, École x2strassen", 1), (2, None, 1), (3, "", 1), (None, "École école", 1)],
                                 "doc_id long, text string, word int")
    found = spellings.vocabulary(spellings.runs(docs, 5), 5, 1).collect()
    assert {(r.word, r.n) for r in found} == {("straße", 1), ("strassen", 3), ("École", 2), ("école", 1)}
    assert spellings.variants(spellings.vocabulary(spellings.runs(docs.limit(0)))).collect() == []
