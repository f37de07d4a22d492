"""Grouping of spelling variants: words one letter apart, found with a bidirectional FM-index.

If two words differ by one inserted, deleted or replaced letter, then they agree in the first or in
the second half of the shorter one. Either half is matched exactly, and the search then goes on
through the other half with one error allowed, narrowing a range of suffix ranks letter by letter.
An FM-index is read from the end of a word to its front; the index of the reversed words is read
the other way, and the two together serve both searches.

Words that share a half are indexed in the same block of the vocabulary, so blocks are searched
apart from each other. The work follows the letters of a block, not its pairs of words. A half that
very many words share is dealt to several blocks.
"""

from __future__ import annotations

from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.llm.common import LOWER, UPPER
from probity.session import scratch_path

LETTER = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_USES = 7, 2
# A word's form is used at least so many times as often as the word itself.
FORM_FACTOR = 10
# Letters that one index holds. Its table of letter counts takes four bytes for each of them and letter of the alphabet.
BLOCK_LETTERS = 100_000


class WordIndex:
    """FM-index over distinct words in code-point order, each with a delimiter before it, joined to a ring."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(codes, return_inverse=True)
        size, self.count = len(codes), len(words)
        # Suffixes are ranked by ever longer beginnings. Delimiters rank as the words that follow them.
        ranks = codes + self.count
        ranks[codes == 0] = np.arange(self.count)
        step, order = 1, np.argsort(ranks, kind="stable")
        while True:
            sorted_ranks = ranks[order]
            places = np.concatenate(([0], np.cumsum(np.diff(sorted_ranks) != 0)))
            ranks = np.empty(size, np.int64)
            ranks[order] = places
            if places[-1] == size - 1:
                break
            ranks = ranks * size + np.roll(ranks, -step)
            order, step = np.argsort(ranks, kind="stable"), 2 * step
        before = codes[order - 1]
        self.seen = np.zeros((size + 1, len(self.alphabet)), np.int32)
        self.seen[np.arange(1, size + 1), before] = 1
        np.cumsum(self.seen, axis=0, out=self.seen)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes))[:-1])).astype(np.int32)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that have the letter before those of the given ranges."""
        return self.first[letter] + self.seen[low, letter], self.first[letter] + self.seen[high, letter]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) where the indexed word has one letter replaced or
        more, and agrees in the last ``exact`` letters."""
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(self.alphabet, flat)
        codes[self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] != flat] = len(self.alphabet)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(sizes) - 1
        # Letters that no indexed word has lead to empty ranges.
        first, seen = np.append(self.first, 0), np.pad(self.seen, ((0, 0), (0, 1)))

        def step(who: np.ndarray, low: np.ndarray, high: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            letter = codes[last[who] - at]
            low, high = first[letter] + seen[low, letter], first[letter] + seen[high, letter]
            alive = low < high
            return who[alive], low[alive], high[alive]

        who = np.arange(len(words))
        low, high = np.zeros(len(words), np.int32), np.full(len(words), self.count, np.int32)
        erred = who[:0], low[:0], high[:0]
        found = []
        for at in range(int(sizes.max(initial=0)) + 1):
            # Any other letter may stand here: instead of the word's own, or before it.
            open_ = exact[who] <= at
            own = np.where(sizes[who] > at, codes[np.maximum(last[who] - at, 0)], 0)
            lows, highs = self.first + self.seen[low[open_]], self.first + self.seen[high[open_]]
            other = lows < highs
            other[:, 0] = False
            inside = own[open_] < len(self.alphabet)
            other[np.flatnonzero(inside), own[open_][inside]] = False
            row, letter = np.nonzero(other)
            branch = who[open_][row], lows[row, letter], highs[row, letter]
            erred = tuple(np.concatenate(x) for x in zip(erred, branch, strict=True))
            ended = sizes[erred[0]] == at
            a, b = self.extend(erred[1][ended], erred[2][ended], 0)
            found.append((erred[0][ended][a < b], a[a < b]))
            erred = step(*(x[~ended] for x in erred), at)
            going = sizes[branch[0]] > at
            erred = tuple(np.concatenate((x, y[going])) for x, y in zip(erred, branch, strict=True))
            going = sizes[who] > at
            who, low, high = step(who[going], low[going], high[going], at)
            if not len(who) and not len(erred[0]):
                break
        return np.concatenate([w for w, _ in found]), np.concatenate([v for _, v in found])


def _near_in_block(block: pa.Table) -> pa.Table:
    """Words that ask, with the words held in the block that are near them and not shorter."""
    turn = -1 if block["turned"][0].as_py() else 1
    words, uses = block["word"].to_pylist(), block["n"].to_numpy()
    held, asks = block["held"].to_numpy(), block["asks"].to_numpy()
    places = {words[k][::turn]: k for k in np.flatnonzero(held)}
    asking = np.flatnonzero(asks)
    if len(places) and len(asking):
        ordered = sorted(places)
        sizes = np.array([len(words[k]) for k in asking])
        who, near = WordIndex(ordered).near([words[k][::turn] for k in asking], sizes // 2 if turn < 0 else sizes - sizes // 2)
        who, near = asking[who], np.array([places[w] for w in ordered])[near]
    else:
        who = near = np.zeros(0, np.int64)
    texts = block["word"].combine_chunks()
    return pa.table({"turned": pa.array(np.full(len(who), turn < 0)), "word": texts.take(pa.array(who)), "n": uses[who],
                     "near": texts.take(pa.array(near)), "near_n": uses[near]})


def runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word for every run of at least ``least`` letters, A-Z lowered; null texts have none."""
    found = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTER}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame, least: int = LEAST_LETTERS, uses: int = LEAST_USES) -> DataFrame:
    """word and n, its number of rows, for words with enough letters and uses."""
    return (words.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= uses))


def _cells(own: Column, parts: Column, asks: Column) -> Column:
    """Where a word goes in the grid of a half's blocks: asking words by rows, held ones by columns."""
    other = F.filter(F.sequence(F.lit(0), parts - 1), lambda k: k != own)
    cell = lambda a, b, asks, held: F.struct(a.alias("a"), b.alias("b"), asks.alias("asks"), held.alias("held"))
    none = F.filter(other, lambda k: F.lit(False))
    return F.concat(F.array(cell(own, own, asks, F.lit(True))),
                    F.transform(other, lambda k: cell(k, own, F.lit(False), F.lit(True))),
                    F.transform(F.when(asks, other).otherwise(none), lambda k: cell(own, k, F.lit(True), F.lit(False))))


def _near_words(words: DataFrame, written, block_letters: int) -> DataFrame:
    """word, near and near_n for all words one letter apart, both ways."""
    size = F.length("word")
    copies = (words.withColumn("shorter", F.explode(F.array(size, size - 1))).withColumn("turned", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("first", F.floor(F.col("shorter") / 2).cast("int"))
              .withColumn("half", F.when(F.col("turned"), F.left("word", F.col("first"))).otherwise(F.right("word", F.col("shorter") - F.col("first"))))
              .select("word", "n", "turned", (F.col("shorter") == size).alias("asks"), F.xxhash64("turned", "shorter", "half").alias("key")))
    letters = F.sum(size + 1)
    hot = written(copies.groupBy("key").agg(letters.alias("letters")).where(F.col("letters") > block_letters)
                  .select("key", F.ceil(F.col("letters") / block_letters).cast("int").alias("parts")), "hot_halves")
    total = words.agg(letters).first()[0] or 0
    # A word comes with two halves of each kind; blocks are filled to two thirds on average.
    blocks = max(1, ceil(3 * total / block_letters))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (copies.join(hot, "key", "left").withColumn("hot", F.col("parts").isNotNull())
             .withColumn("cell", F.explode(_cells(F.pmod(F.xxhash64("word"), parts).cast("int"), parts, F.col("asks"))))
             .select("turned", "hot", F.when(F.col("hot"), F.col("key")).otherwise(F.pmod("key", F.lit(blocks))).alias("block"),
                     "cell.a", "cell.b", "word", "n", "cell.asks", "cell.held"))
    pairs = (dealt.groupBy("turned", "hot", "block", "a", "b")
             .applyInArrow(_near_in_block, "turned boolean, word string, n long, near string, near_n long")
             # Pairs that agree in both halves are found both ways; one is enough.
             .withColumn("first", F.floor(F.length("word") / 2).cast("int"))
             .where(F.col("turned") | (F.left("word", F.col("first")) != F.left("near", F.col("first")))))
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.when(F.length("word") == F.length("near"), F.array(there)).otherwise(F.array(there, back))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def variants(words: DataFrame, factor: int = FORM_FACTOR, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """word, form, root, n, n_near, form_n for every row of ``words`` (distinct word, and n, its uses).

    Near words differ by one inserted, deleted or replaced letter. A word's form is the near word
    with the largest n (of equal ones the first in code-point order) if that is at least ``factor``
    (2 or more) times its own, else null; root is what the forms lead to, the word itself if it has
    none. Words may be of any length; an empty table gives an empty result.
    """
    spark, folder = words.sparkSession, scratch_path(words.sparkSession, "spellings")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = _near_words(words, written, block_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    form = F.when(-F.col("best.minus_n") >= factor * F.col("n"), F.struct(F.col("best.near").alias("word"), (-F.col("best.minus_n")).alias("n")))
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")), "forms")

    # Every form is used ``factor`` times as often, which bounds the way to the root; each round doubles what is behind.
    roots = found.where("form IS NOT NULL").select("word", F.col("form.word").alias("root"))
    longest = log10(max(1, words.agg(F.max("n")).first()[0] or 1)) / log10(factor) + 1
    for k in range(ceil(log2(longest + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots_{k}")
    return found.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
