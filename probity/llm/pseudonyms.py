"""Format-preserving pseudonyms for personal data.

Cards, phone numbers, addresses of machines, social security numbers, dates and the names in
e-mail addresses are found by pattern and validated. Each is a number in the range of its format,
and a keyed Feistel network permutes that range: a value becomes another valid one of the same
format, equal values get equal pseudonyms in every document, and only the key's owner can undo it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probity.llm.common import fresh_name

ROUNDS = 8
KINDS = ("email", "date", "ssn", "ip", "card", "phone")
EMAIL = re.compile(r"(?<![\w.%+-])([A-Za-z0-9._%+-]+)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
NUMBER = re.compile(r"""(?<![\w.])(?:
    (?P<date>\d{4}-\d\d-\d\d | \d\d/\d\d/\d{4} | \d\d\.\d\d\.\d{4})
  | (?P<ssn>\d{3}-\d\d-\d{4})
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7} | \d{4}[ -]?\d{6}[ -]?\d{5})
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4} | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4})
)(?!\w|[.-]\d)""", re.VERBOSE | re.ASCII)
# Letters and digits of an e-mail name that are permuted together; valid names have no more.
NAME_PART = 64
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # up to the end of 2099


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``; walks on while it lands outside."""
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            mark = blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key, digest_size=16 + side.bit_length() // 8).digest()
            left, right = right, (left + int.from_bytes(mark, "little")) % side
        value = left * side + right
        if value < size:
            return value


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}d}"
    return _refill(text, body + str(luhn_digit(body)))


def _phone(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    own = digits[-10:]  # a number written without its country stays linked to itself with it
    return _refill(text, digits[:-10] + f"{permute(int(own), 10 ** len(own), key, 'phone'):0{len(own)}d}")


def _ssn(text: str, key: bytes) -> str | None:
    def valid(n: int) -> bool:
        area, group, serial = n // 10**6, n // 10**4 % 100, n % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_digits(text))
    if not valid(number):
        return None
    number = permute(number, 10**9, key, "ssn")
    while not valid(number):
        number = permute(number, 10**9, key, "ssn")
    return _refill(text, f"{number:09d}")


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or parts[0] == 0:
        return None
    number = permute(int.from_bytes(bytes(parts), "big") - 2**24, 255 * 2**24, key, "ip") + 2**24
    return ".".join(map(str, number.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    a, b, c = map(int, re.split(r"\D", text))
    try:
        day = date(a, b, c) if a > 99 else date(c, b, a)
    except ValueError:
        return None
    at = (day - FIRST_DAY).days
    if not 0 <= at < DAYS:
        return None
    new = FIRST_DAY + timedelta(permute(at, DAYS, key, "date"))
    return _refill(text, f"{new:%Y%m%d}" if a > 99 else f"{new:%d%m%Y}")


def _email(name: str, key: bytes) -> str:
    """Letters stay letters and digits digits, so the name keeps its shape."""
    bases = [(c, 10, "0") if c.isdigit() else (c, 26, "a" if c.islower() else "A") for c in name if c.isalnum()]
    new: list[str] = []
    for start in range(0, len(bases), NAME_PART):
        part, number, size = bases[start:start + NAME_PART], 0, 1
        for c, base, zero in part:
            number, size = number * base + ord(c) - ord(zero), size * base
        number, letters = permute(number, size, key, f"email{start or ''}"), []
        for _, base, zero in reversed(part):
            number, digit = divmod(number, base)
            letters.append(chr(ord(zero) + digit))
        new += reversed(letters)
    letters = iter(new)
    return "".join(next(letters) if c.isalnum() else c for c in name)


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {"date": _date, "ssn": _ssn, "ip": _ip, "card": _card, "phone": _phone}


def pseudonymized(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)

    def number(match: re.Match) -> str:
        new = REPLACE[match.lastgroup](match[0], key)
        counts[match.lastgroup] += new is not None
        return match[0] if new is None else new

    def address(match: re.Match) -> str:
        counts["email"] += 1
        return _email(match[1], key) + match[2]

    # Addresses keep digits, so numbers are replaced between them and not in them.
    parts, at = [], 0
    for match in EMAIL.finditer(text) if "@" in text else ():
        parts += [NUMBER.sub(number, text[at:match.start()]), address(match)]
        at = match.end()
    return "".join([*parts, NUMBER.sub(number, text[at:])]), counts


def _key(text: str) -> bytes:
    """The key as the hash takes it: longer ones are hashed first."""
    if not text:
        raise ValueError("pseudonyms need a key")
    key = text.encode()
    return key if len(key) <= 64 else blake2b(key).digest()


def _batches(batches: Iterator[pa.RecordBatch], key: bytes, text: str, counts: str | None) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            texts = batch[text].to_pylist()
            # Every kind of value has a digit or an @.
            marked = pc.fill_null(pc.match_substring_regex(batch[text], "[0-9@]"), False).to_pylist()
            done = [pseudonymized(t, key) if m else (t, dict.fromkeys(KINDS, 0)) for t, m in zip(texts, marked, strict=True)]
            columns = {n: batch[n] for n in batch.schema.names}
            columns[text] = pa.array([t for t, _ in done], pa.string())
            if counts:
                columns[counts] = pa.array([c for _, c in done], pa.struct([(k, pa.int32()) for k in KINDS]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``; every other column and row stays as it is.

    Null and empty texts stay too, repeated rows stay equal, and an empty table stays empty.
    """
    text, row = fresh_name(docs, "_text"), fresh_name(docs, "_row")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias(row)
    slim = docs.select(F.col("text").cast("string").alias(text), others)
    changed = slim.mapInArrow(partial(_batches, key=_key(key), text=text, counts=None), slim.schema)
    return changed.select(*[F.col(text).alias(c) if c == "text" else F.col(row)[c].alias(c) for c in docs.columns])


def report(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms, and the number of values replaced of each kind (n_email, n_date, ...).

    Null texts stay null with counts of 0; repeated rows give equal rows; other columns are
    ignored; an empty table gives an empty result.
    """
    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, found struct<{','.join(f'{k}:int' for k in KINDS)}>"
    out = slim.mapInArrow(partial(_batches, key=_key(key), text="text", counts="found"), schema)
    return out.select("doc_id", "text", *[F.col("found")[k].alias(f"n_{k}") for k in KINDS])
