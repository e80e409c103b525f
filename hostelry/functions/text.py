"""Text predicates and concatenation rules used by the form checks and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the value holds a non-whitespace character; NULL gives false."""
    return F.coalesce(col(c).rlike(r"\S"), F.lit(False))


def filled(c: str | Column) -> Column:
    """True when the value is non-NULL and not the empty string (blanks count as filled)."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def concat_empty_nulls(*parts: str | Column) -> Column:
    """Concatenate with NULL parts read as empty, like PostgreSQL ``CONCAT``."""
    return F.concat_ws("", *[F.coalesce(col(p), F.lit("")) for p in parts])


def concat_null_text(*parts: str | Column) -> Column:
    """Concatenate with NULL parts written as the word ``null``, like a JS template string."""
    return F.concat(*[F.coalesce(col(p), F.lit("null")) for p in parts])


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def error_list(*checks: tuple[str, Column]) -> Column:
    """``array<string>`` of the names whose failure condition is true, in the given order."""
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]),
                    lambda x: x.isNotNull())
