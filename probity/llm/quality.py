"""Quality rules: a table of thresholds compiled into one projection over whole texts.

Every rule bounds one measure of a text (length, symbols, stop words, lines). The measures are
built-in array and string functions, so no text leaves the JVM and no row is shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.llm.common import fresh_name, words_of

WINDOW = 5
SYMBOLS = r"[^#*$%&|<>]+"

# Frequent function words of the languages the documents are written in.
STOP_WORDS = (
    "the be to of and that have with for in is it was on are this "
    "de la le les des et en un une que qui dans pour est du sur au par pas "
    "der die und das den ist von mit zu ein eine im nicht auch auf sich "
    "el los las y por con para es una del se al lo como"
).split()


class Rule(NamedTuple):
    """Bounds of one measure, both included; None leaves a side open. Shorter texts than ``from_words`` pass."""

    measure: str
    low: float | None
    high: float | None
    from_words: int = 0


RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None, from_words=50),
    Rule("exclamations_per_word", None, 0.5),
    Rule("repeated_line_share", None, 0.5),
    Rule("repeated_word_share", None, 0.2),
)


def _repeated_windows(words: Column) -> Column:
    """A hash of each window of five words, in order (64 bits: equal windows of one text)."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _following(values: Column) -> Column:
    """The array without its first element, one shorter than the array it is zipped with."""
    return F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at the given ascending positions, each counted once."""
    steps = F.zip_with(starts, _following(starts), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measured(docs: DataFrame, text: str = "text", name: str = "measures") -> DataFrame:
    """Add one struct column ``name`` with the measures of ``text``; a null text measures as empty.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words inside any
    five-word window that occurs twice or more in the text) and the ratios that rules may bound.
    Ratios of a text without words are 0.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [fresh_name(docs, x) for x in ("_words", "_lines", "_windows", "_sorted", "_starts")]
    words, lines, windows, ordered, starts = map(F.col, names)
    has_word = r"[^\x20\x09-\x0D]"
    step = docs.select(*kept, words_of(body).alias(names[0]),
                       F.filter(F.split(body, "\n"), lambda x: x.rlike(has_word)).alias(names[1]))
    step = step.select(*kept, words, lines, _repeated_windows(words).alias(names[2]))
    # Most texts repeat no window; only the others pay for sorting their windows.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    step = step.select(*kept, words, lines, F.when(repeats, F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias(names[3]))
    twice = F.flatten(F.zip_with(ordered, _following(ordered), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    step = step.select(*kept, words, lines, F.sort_array(F.array_distinct(twice)).alias(names[4]))

    n_words = F.size(words).cast("long")
    word_chars = F.length(F.array_join(words, "")).cast("long")
    n_symbols = F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long")
    n_dup = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    n_repeat = F.coalesce(_covered_words(starts), F.lit(0)).cast("long")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    stops = F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))
    # The row number keeps filters on the measures above them: pushed below, they would compute each
    # array anew for every word.
    return step.select(*kept, F.struct(
        F.monotonically_increasing_id().alias("row"), n_words.alias("n_words"), word_chars.alias("word_chars"), n_symbols.alias("n_symbols"),
        n_dup.alias("n_dup_lines"), n_repeat.alias("n_repeat_words"),
        share(word_chars, n_words).alias("mean_word_chars"), share(n_symbols, n_words).alias("symbols_per_word"),
        share(stops, n_words).alias("stop_word_share"),
        share(F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit(""))), n_words).alias("exclamations_per_word"),
        share(n_dup, F.size(lines)).alias("repeated_line_share"),
        share(n_repeat, n_words).alias("repeated_word_share")).alias(name))


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds; a table of no rules keeps everything."""
    tests = [(r, measures[r.measure] >= r.low) for r in rules if r.low is not None]
    tests += [(r, measures[r.measure] <= r.high) for r in rules if r.high is not None]
    held = [test | (measures["n_words"] < r.from_words) if r.from_words else test for r, test in tests]
    return reduce(lambda a, b: a & b, held, F.lit(True))


def base_failure(measures: Column) -> Column:
    """Fewer than ten words, or more than a fifth of the words inside repeated windows."""
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and the ratios. Null and empty texts have no words and fail; repeated rows are judged alike;
    other columns are ignored; an empty table gives an empty result.
    """
    m = F.col("measures")
    out = measured(docs.select("doc_id", "text")).select("doc_id", m, base_failure(m).alias("base_failed"))
    return out.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", (~F.col("base_failed") & passes(m, rules)).alias("kept"),
        *[m[c].alias(c) for c in ("mean_word_chars", "symbols_per_word", "stop_word_share", "exclamations_per_word",
                                  "repeated_line_share")])


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    name = fresh_name(docs, "_measures")
    m = F.col(name)
    return measured(docs, name=name).where(~base_failure(m) & passes(m, rules)).select(*[f"`{c}`" for c in docs.columns])
