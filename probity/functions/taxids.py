"""Tax-id expressions: padding, punctuation stripping and CPF/CNPJ splitting.

A CPF (person) has 11 digits and a CNPJ (company) 14. Ids often lose their leading zeros on the
way, so marts compare ids only after padding them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CPF_WIDTH = 11
CNPJ_WIDTH = 14

# Masked CNPJ as published: 99.999.999/9999-99.
CNPJ_MASK = r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}$"
CNPJ_DIGITS = r"^[0-9]{14}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(value, width: int) -> Column:
    """Left-pad with '0' to ``width``; values already that long or longer stay unchanged."""
    v = _col(value)
    return F.when(F.length(v) >= width, v).otherwise(F.lpad(v, width, "0"))


def pad_tax_id(value, kind, keep_other: bool = False) -> Column:
    """Padded tax id by person kind: 11 characters for kind 1, 14 for kind 2.

    Other kinds (null included) give null, or the raw value with ``keep_other``.
    """
    v, k = _col(value), _col(kind)
    other = v if keep_other else F.lit(None).cast("string")
    return F.when(k == 1, zero_pad(v, CPF_WIDTH)).when(k == 2, zero_pad(v, CNPJ_WIDTH)).otherwise(other)


def strip_tax_id(value, company_slash: bool = True) -> Column:
    """Remove '.' and '-' (and '/', for company masks); other characters such as '*' stay."""
    chars = ".-/" if company_slash else ".-"
    return F.translate(_col(value), chars, "")


def split_tax_id(value, by: str = "mask") -> tuple[Column, Column]:
    """Split a published document into ``(cpf, cnpj)``; the unused one is ''.

    ``by="mask"``: a CNPJ is text in the CNPJ mask or exactly 14 digits.
    ``by="length"``: a CNPJ is anything that is not 14 characters long after stripping -- the
    rule of the spreadsheet exports, where a 14-character value is a formatted CPF.
    """
    v = _col(value)
    digits = strip_tax_id(v)
    if by == "mask":
        is_cnpj = v.rlike(CNPJ_MASK) | v.rlike(CNPJ_DIGITS)
    elif by == "length":
        is_cnpj = F.length(v) != 14
    else:
        raise ValueError(f"unknown split rule {by!r}")
    is_cnpj = F.coalesce(is_cnpj, F.lit(False))
    cpf = F.when(is_cnpj, F.lit("")).otherwise(digits)
    cnpj = F.when(is_cnpj, digits).otherwise(F.lit(""))
    return cpf, cnpj
