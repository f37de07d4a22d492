"""Secret scans: known key formats, and tokens that look random to character Markov models.

Known formats are found by pattern. Two models of adjacent characters are trained from labelled
samples of the corpus itself: the values of known formats as random strings, and the other long
tokens as ordinary identifiers. A further token is reported if its mean log-likelihood ratio per
character pair stands out from those of ordinary tokens that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.session import scratch_path


class Kind(NamedTuple):
    """A key format; every match contains one of ``signs`` (if any are given).

    Matches whose ``group`` is shorter than ``least`` characters are dropped.
    """

    name: str
    pattern: str
    group: int
    least: int
    signs: tuple[str, ...] = ()


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
         (":", "=")),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18, ("AKIA",)),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
)
TOKEN = Kind("token", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", 0, 16)
# Table size per side: every ASCII code.
CODES = 128
# Keys of a format that neither sample shows have ratios around 0, ordinary tokens far lower ones. A token
# counts as random above this share of the median ratio of held-out ordinary tokens.
RANDOM_SHARE = 1 / 3


# Array elements that are gone through together: appending one by one copies what is there.
CHUNK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array that is not empty, cut into arrays of up to CHUNK elements."""
    return _once(items, lambda a: F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / CHUNK).cast("int")),
                                              lambda k: F.slice(a, k * CHUNK + 1, CHUNK)))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,value:string>>")


def _matches(text: Column, kind: Kind, group: int) -> Column:
    """All matches of a kind; texts without any of its signs are not searched."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group))
    if not kind.signs:
        return found
    return F.when(reduce(or_, [text.contains(sign) for sign in kind.signs]), found).otherwise(F.array().cast("array<string>"))


def _located(text: Column, kind: Kind, found: Column) -> Column:
    """The matches ``found`` in order as (start, end, value): code points, end exclusive, value of the group.

    The texts between matches and the matches add up to the positions. Texts without a match are
    not searched again.
    """
    values = found if kind.group == 0 else _matches(text, kind, kind.group)
    sized = F.arrays_zip(F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"), values.alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + item["size"]
        row = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(end.isNotNull(), F.concat(state["spans"], F.array(row))).otherwise(state["spans"]).alias("spans"))

    def placed(chunks: Column) -> Column:
        sizes = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda s, x: s + x["gap"] + F.coalesce(x["size"], F.lit(0))))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
        return F.flatten(F.zip_with(chunks, F.slice(starts, 1, F.size(chunks)), lambda c, start: F.aggregate(
            c, F.struct(start.alias("at"), _no_spans().alias("spans")), step, lambda s: s["spans"])))

    spans = F.when(F.size(found) > 0, _once(_chunks(sized), placed)).otherwise(_no_spans())
    return F.filter(spans, lambda s: F.length(s["value"]) >= kind.least)


def located_tokens(docs: DataFrame) -> DataFrame:
    """Per document the spans of each known kind, and the other long tokens, in array columns."""
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", "text", *[_matches(text, k, 0).alias(k.name) for k in (*KINDS, TOKEN)])
    spans = found.select("doc_id", *[_located(text, k, F.col(k.name)).alias(k.name) for k in (*KINDS, TOKEN)])
    known = F.concat(*[k.name for k in KINDS])

    def apart(tokens: Column) -> Column:
        """Tokens of a chunk that overlap no known span; only spans within the chunk's range are compared."""
        near = F.filter(known, lambda s: (s["start"] < F.element_at(tokens, -1)["end"]) & (tokens[0]["start"] < s["end"]))
        return _once(near, lambda spans: F.filter(tokens, lambda t: ~F.exists(
            spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))))

    both = (F.size("token") > 0) & (F.size(known) > 0)
    return spans.withColumn("token", F.when(both, F.flatten(F.transform(_chunks(F.col("token")), apart))).otherwise(F.col("token")))


def _pairs(value: Column) -> Column:
    """Index of each pair of adjacent characters in the table; characters beyond ASCII give none."""
    codes = F.transform(F.split(value, ""), F.ascii)
    index = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * CODES + b)
    return F.filter(index, lambda x: x.between(0, CODES * CODES - 1))


def _ratio(value: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair."""
    ratios = F.split(F.lit(",".join(f"{x:.4g}" for x in table)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda s, p: s + F.get(ratios, p)) / (F.length(value) - 1)


def _table(tally: dict[int, tuple[int, int]]) -> list[float]:
    """Log-likelihood ratio of each character after each other one, from random and ordinary counts per pair."""
    used = sorted({code for pair in tally for code in divmod(pair, CODES)})
    table = [0.0] * (CODES * CODES)
    for a in used:
        row = [tally.get(a * CODES + b, (0, 0)) for b in used]
        random, ordinary = (sum(x[k] for x in row) + len(used) for k in (0, 1))
        for b, (r, o) in zip(used, row, strict=True):
            table[a * CODES + b] = log((r + 1) / random) - log((o + 1) / ordinary)
    return table


def train(found: DataFrame) -> tuple[list[float], float]:
    """Log-likelihood ratio (random against ordinary) of each character after each other one, and
    the mean ratio above which a token counts as random.

    Counted over all documents; what reaches the driver is at most two rows per pair of ASCII codes.
    The limit is set with a table that a quarter of the distinct tokens had no part in, by the
    median of the ordinary ones among these, which keys among them hardly move. Without any it is 0.
    """
    labelled = lambda label: lambda s: F.struct(F.lit(label).alias("random"), s["value"].alias("value"))
    held_out = F.crc32("value") % 4 == 0
    samples = found.select(F.explode(F.concat(
        *[F.transform(k.name, labelled(1)) for k in KINDS], F.transform("token", labelled(0)))).alias("s")).select("s.*")
    counts = (samples.select("random", held_out.alias("held_out"), F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("pair", "held_out").agg(F.sum("random").alias("random"), F.sum(1 - F.col("random")).alias("ordinary"))
              .collect())
    fitted = {r["pair"]: (r["random"], r["ordinary"]) for r in counts if not r["held_out"]}
    tally = dict(fitted)
    for r in counts:
        if r["held_out"]:
            random, ordinary = fitted.get(r["pair"], (0, 0))
            tally[r["pair"]] = random + r["random"], ordinary + r["ordinary"]
    unseen = samples.where((F.col("random") == 0) & held_out).select("value").distinct()
    median = unseen.agg(F.percentile_approx(_ratio(F.col("value"), _table(fitted)), 0.5)).first()[0]
    return _table(tally), RANDOM_SHARE * min(median or 0.0, 0.0)


def scan(docs: DataFrame, random_above: float | None = None) -> DataFrame:
    """Spans of secrets per document.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the known kinds' spans written as
    ``kind:start:end``, by start, then kind in the order of KINDS, joined by commas) and spans (all
    of them, with kind ``random`` for those of the models, written alike). Null texts count as empty
    and have no span; repeated rows give equal rows; other columns are ignored; an empty table
    gives an empty result. The tokens found are written once to the shared folder, so each text is
    read once for training and scanning. ``random_above`` replaces the learned limit of the ratio.
    """
    path = scratch_path(docs.sparkSession, "secrets")
    located_tokens(docs).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    table, learned = train(found)
    limit = learned if random_above is None else random_above
    found = found.withColumn("token", F.filter("token", lambda s: _ratio(s["value"], table) > limit))
    names = [*[k.name for k in KINDS], "random"]
    placed = lambda kind: lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    rows = [F.transform(column, placed(kind)) for kind, column in enumerate([*names[:-1], "token"])]
    written = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1), s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS],
                        F.sha2(written(F.concat(*rows[:-1])), 256).alias("base_sha256"), written(F.concat(*rows)).alias("spans"))
