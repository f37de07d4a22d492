"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than blanks and the control characters tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BLANK), ""), F.array().cast("array<string>"))


def fresh_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of the frame has that name in any case."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
