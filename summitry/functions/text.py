"""Text helpers that reproduce the catalogue's comparison rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ci(col: Column | str) -> Column:
    """Comparison key for text that ignores case and trailing spaces (accents kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def ci_equal(a: Column, b: Column) -> Column:
    """Equality ignoring case and trailing spaces; NULL when either side is NULL."""
    return ci(a) == ci(b)


def ci_null_safe_equal(a: Column, b: Column) -> Column:
    """Null-safe equality ignoring case and trailing spaces."""
    return ci(a).eqNullSafe(ci(b))


def is_usable_text(col: Column) -> Column:
    """True when the text has at least one non-whitespace character (Unicode white space)."""
    return F.coalesce(col.rlike(r"(?U)\S"), F.lit(False))


def split_list(col: Column, sep: str) -> Column:
    """Split a separated list, trim the entries and drop empty ones."""
    return F.filter(F.transform(F.split(col, sep), lambda s: F.trim(s)), lambda s: s != "")


def rank_in(value: Column, ordered: list[str] | Column, lower: bool = True) -> Column:
    """1-based rank of ``value`` in ``ordered``; unknown or NULL values rank last."""
    arr = F.array(*[F.lit(v.lower() if lower else v) for v in ordered]) if isinstance(ordered, list) else ordered
    v = F.lower(value) if lower else value
    pos = F.array_position(arr, v)
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(2147483647).cast("long")).cast("long")


def key_text(*cols: Column) -> Column:
    """Key columns cast to text and joined by '|' (NULL parts become empty)."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
