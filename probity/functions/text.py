"""Text expressions: slicing, stripping, scrubbing, accents, labels and formatted values."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 accented letters and their plain forms, used to drop accents from values on the JVM.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"

# Surrounding white space as Python's str.strip() sees it in Latin-1 text.
_EDGE_BLANKS = r"^[\s\u00A0\u0085]+|[\s\u00A0\u0085]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(value) -> Column:
    """Remove surrounding white space, tabs and no-break spaces included (``trim`` keeps them)."""
    return F.regexp_replace(_col(value), _EDGE_BLANKS, "")


def slice_strip(value, start: int, end: int, blank: tuple[str, ...] = ()) -> Column:
    """Zero-based, end-exclusive slice, stripped; values listed in ``blank`` become ''."""
    piece = strip_blanks(F.substring(_col(value), start + 1, end - start))
    if blank:
        piece = F.when(piece.isin(*blank), F.lit("")).otherwise(piece)
    return piece


def is_blank_or_digits(value) -> Column:
    """True for '' or an all-digit string (the check the registry loads apply to integer fields)."""
    v = _col(value)
    return (v == "") | v.rlike(r"^[0-9]+$")


def blank_to_int(value) -> Column:
    """'' gives null; digits give an int (callers check digits first)."""
    v = _col(value)
    return F.when(v == "", F.lit(None).cast("int")).otherwise(v.try_cast("int"))


def strip_accents(value) -> Column:
    """Drop accents from Latin-1 letters of a value, on the JVM."""
    return F.translate(_col(value), ACCENTED, PLAIN)


def plain_name(value) -> Column:
    """A name for comparison: no accents, upper case, single blanks and none at the ends."""
    return F.upper(strip_accents(F.regexp_replace(strip_blanks(value), r"[\s\u00A0\u0085]+", " ")))


# The same in SQL, for names of Latin-1 letters.
PLAIN_NAME_SQL = "upper(trim(regexp_replace(translate({c}, '" + ACCENTED + "', '" + PLAIN + "'), '\\s+', ' ', 'g')))"


def strip_accents_text(text: str) -> str:
    """Drop combining marks after NFKD decomposition (for column names, on the driver)."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def normalize_header(name: str) -> str:
    """Header as stored: spaces become '_' and accents go; case and hyphens stay."""
    return strip_accents_text(name).replace(" ", "_")


def scrub_text(value, rules: dict[str, str]) -> Column:
    """Literal replacements, applied in the given order (e.g. NUL bytes, quotes, newlines)."""
    out = _col(value)
    for old, new in rules.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def remove_nul(value) -> Column:
    """Remove every NUL character, leaving the rest of the text untouched."""
    return F.regexp_replace(_col(value), "\u0000", "")


def canonical_label(value, aliases: dict[str, str]) -> Column:
    """Map alternative spellings to one label; other values pass through."""
    v = _col(value)
    out = v
    for alias, label in aliases.items():
        out = F.when(v == alias, F.lit(label)).otherwise(out)
    return out


def regex_rewrite(value, pattern: str, replacement: str) -> Column:
    """Regex replace; ``replacement`` may refer to groups as ``$1``."""
    return F.regexp_replace(_col(value), pattern, replacement)


def ratio_text(numerator, denominator) -> Column:
    """Text "a / b" of two counts, never divided."""
    return F.concat(_col(numerator).cast("string"), F.lit(" / "), _col(denominator).cast("string"))


def decimal_text(value) -> Column:
    """A count as decimal text."""
    return _col(value).cast("string")
