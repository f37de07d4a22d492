"""Toxicity by class-conditional Kneser-Ney models of the letters of words.

Two models of the next letter given the last four are trained, one on the words of toxic texts and
one on those of ordinary texts. Both back off to the same shorter contexts, counted over all
texts, so an inflected form that neither has seen is judged by the stem it shares with known ones.
A word's evidence is the difference of its log-likelihoods; a text is scored by the mean evidence
per letter of its most telling word, set on a scale from 0 to 1 with texts the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.llm.common import words_of
from probity.session import scratch_path

ORDER = 5
DISCOUNT = 0.75
# Most labelled texts used, ordinary and toxic (a quarter of them only set the scale).
SAMPLE = (8_000, 4_000)
# Words whose evidence a worker remembers before it starts anew.
REMEMBERED = 2_000_000
# The shared counts of each length go into so many slots by hash, which bounds what reaches the driver and
# the tasks: two rows per slot and length, 33 million at most, whatever script the texts are in.
SLOTS = 2**22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words' letters, each word framed by blanks, where real letters stand, and where words end among these."""
    framed = "".join(" " * (ORDER - 1) + w + " " for w in words)
    codes = np.frombuffer(framed.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    inside = np.ones(len(codes), bool)
    for k in range(ORDER - 1):
        inside[np.cumsum(sizes) - sizes + k] = False
    return codes, np.flatnonzero(inside), np.cumsum(sizes - ORDER + 1)


def _grams(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the last ``length`` letters at each place, and of these without the very last; slots below ORDER."""
    context = np.zeros(len(at), np.uint64)
    for k in range(1, length):
        context += (codes[at - k] + np.uint64(1)) * _BASE ** np.uint64(k + 1)
    gram = context + (codes[at] + np.uint64(1)) * _BASE
    gram, context = (x ^ (x >> np.uint64(29)) for x in (gram, context))
    if length == ORDER:
        return gram, context
    # The upper bits of a product depend on all letters.
    return tuple((x * _BASE) >> np.uint64(64 - SLOTS.bit_length() + 1) for x in (gram, context))


class Counts(NamedTuple):
    """Sorted hashes with a count each; absent ones count 0."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> Counts:
        distinct, place = np.unique(keys, return_inverse=True)
        return cls(distinct, np.bincount(place, weights, len(distinct)).astype(np.float32))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.float32)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], np.float32(0))


class Level(NamedTuple):
    """Counts of letters after a context, and per context their total and the number of distinct letters."""

    grams: Counts
    totals: Counts
    kinds: Counts

    @classmethod
    def of(cls, grams: np.ndarray, contexts: np.ndarray, weights: np.ndarray) -> Level:
        used = weights > 0
        grams, contexts, weights = grams[used], contexts[used], weights[used]
        return cls(Counts.of(grams, weights), Counts.of(contexts, weights), Counts.of(contexts))

    def smooth(self, grams: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total = np.maximum(self.totals(contexts), 1e-9)
        seen = total > 0.5
        own = np.maximum(self.grams(grams) - DISCOUNT, 0) / total
        return np.where(seen, own + DISCOUNT * self.kinds(contexts) / total * shorter, shorter)


class Model(NamedTuple):
    """Shared counts of shorter contexts, counts of the longest per class, and the scale of the score."""

    shared: list[Level]
    toxic: Level
    ordinary: Level
    slope: float = 1.0
    centre: float = 0.0

    def evidence(self, words: list[str]) -> np.ndarray:
        """Per word, the mean over its letters of the log-likelihood ratio of toxic to ordinary."""
        codes, at, ends = _letters(words)
        shorter = np.full(len(at), 1e-4)
        for length, level in enumerate(self.shared, 1):
            shorter = level.smooth(*_grams(codes, at, length), shorter)
        gram, context = _grams(codes, at, ORDER)
        ratio = np.log(self.toxic.smooth(gram, context, shorter)) - np.log(self.ordinary.smooth(gram, context, shorter))
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return np.add.reduceat(ratio, starts) / (ends - starts) if len(ends) else np.zeros(0)


def _shorter_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams of each length below ORDER in words, once for each letter that stands before them."""
    for batch in batches:
        codes, at, _ = _letters(batch["word"].to_pylist())
        longer = _grams(codes, at, ORDER)[0]
        for length in range(ORDER - 1, 0, -1):
            first = np.unique(longer, return_index=True)[1]
            gram, context = _grams(codes, at, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), length, np.int32)), *[pa.array(x[first].view(np.int64)) for x in (longer, gram, context)]],
                ["length", "longer", "gram", "context"])
            longer = gram


def shared_levels(docs: DataFrame) -> list[Level]:
    """How many different letters stand before each gram below ORDER, in the words of all documents.

    They are added up by slot before they reach the driver, so their number has a bound.
    """
    words = docs.select(F.explode(words_of(F.lower("text"))).alias("word")).distinct()
    found = words.mapInArrow(_shorter_grams, "length int, longer long, gram long, context long").distinct()
    counts = found.groupBy("length", "gram", "context").count()
    slot = lambda name, ends: F.struct(F.lit(ends).alias("context"), F.col(name).cast("int").alias("slot"))
    sums = (counts.select("length", F.explode(F.array(slot("gram", False), slot("context", True))).alias("s"), "count")
            .groupBy("length", "s.context", "s.slot").agg(F.sum("count").cast("float").alias("total"), F.count("*").cast("float").alias("kinds"))
            .toArrow().sort_by("slot"))
    length, context, slots, total, kinds = (sums[c].to_numpy() for c in ("length", "context", "slot", "total", "kinds"))

    def level(k: int) -> Level:
        of = [(length == k) & (context == ends) for ends in (False, True)]
        keys = [slots[rows].astype(np.uint64) for rows in of]
        return Level(Counts(keys[0], total[of[0]]), Counts(keys[1], total[of[1]]), Counts(keys[1], kinds[of[1]]))

    return [level(k) for k in range(1, ORDER)]


def fit(words: list[str], toxic: np.ndarray, ordinary: np.ndarray, shared: list[Level]) -> Model:
    """Models from distinct words, how often each occurs in toxic and in ordinary texts, and the shared counts."""
    codes, at, ends = _letters(words)
    of_word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    gram, context = _grams(codes, at, ORDER)
    return Model(shared, *[Level.of(gram, context, counts[of_word].astype(np.float32)) for counts in (toxic, ordinary)])


def scaled(model: Model, strengths: np.ndarray, toxic: np.ndarray) -> Model:
    """The model with a logistic scale from texts it was not fitted on (gradient steps, lightly held back)."""
    if len(set(toxic.tolist())) < 2:
        return model
    slope, centre = 10.0, float(strengths[toxic == 1].mean() + strengths[toxic == 0].mean()) / 2
    for _ in range(2000):
        off = 1 / (1 + np.exp(-slope * (strengths - centre))) - toxic
        slope -= 5 * (float((off * (strengths - centre)).mean()) + 1e-4 * slope)
        centre += 0.05 * float(off.mean())
    return model._replace(slope=max(slope, 1e-3), centre=centre)


def _strengths(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """doc_id and evidence of the most telling word of each text; a text without words has none (0)."""
    known: dict[str, float] = {}
    for whole in batches:
        for start in range(0, whole.num_rows, 2000):
            batch = whole.slice(start, 2000)
            lists = pc.ascii_split_whitespace(batch["text"].fill_null("").cast(pa.large_string()))
            found = lists.flatten().dictionary_encode()
            words = found.dictionary.to_pylist()
            if len(known) > REMEMBERED:
                known.clear()
            new = [w for w in words if w not in known]
            known.update(zip(new, model.evidence([w.lower() for w in new]).tolist(), strict=True))
            known[""] = 0.0
            values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))[found.indices.to_numpy()]
            # Splitting gives every text at least one word, if an empty one.
            strengths = np.maximum.reduceat(values, lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(strengths)], ["doc_id", "strength"])


def _with_strength(docs: DataFrame, model: Model) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_strengths, model=model), f"doc_id {id_type}, strength double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a sample of labelled texts outside the held-out quarter, SAMPLE texts at most of each class.

    The shared counts need no labels and cover all documents.
    """
    path = scratch_path(docs.sparkSession, "toxicity")
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(SAMPLE[k]) for k in (0, 1)]
    # At most the sum of SAMPLE rows.
    docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path).withColumn("scales", F.pmod(order, F.lit(4)) == 0)
    counts = (sample.where("NOT scales").select("toxic", F.explode(words_of(F.lower("text"))).alias("word"))
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).toArrow())
    model = fit(counts["word"].to_pylist(), *[counts[c].to_numpy().astype(np.float32) for c in ("toxic", "ordinary")],
                shared_levels(docs))
    rest = _with_strength(sample.where("scales"), model).join(sample.select("doc_id", "toxic"), "doc_id").toArrow()
    return scaled(model, rest["strength"].to_numpy(), rest["toxic"].to_numpy())


def score(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is likelier toxic) and predicted (1 from ``toxic_from`` on).

    Only texts are scored on; null and empty ones carry no evidence and score low. Repeated rows
    give equal rows; other columns are ignored; an empty table gives an empty result. Without
    labels of both classes every text gets the same evidence.
    """
    model = train(docs, labels)
    value = 1 / (1 + F.exp(-model.slope * (F.col("strength") - model.centre)))
    return (_with_strength(docs, model).select("doc_id", held_out().alias("held_out"), value.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= toxic_from, 1).otherwise(0)))
