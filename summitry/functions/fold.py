"""Accent and case folding for name search, built from Unicode decomposition.

A search term matches a name when both fold to the same key: upper-cased, with
letters carrying diacritics reduced to their base letter. Norwegian letters fold
as ø to O, æ to AE and å to A; ŋ and ŧ are letters of their own and stay.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a Unicode decomposition that still fold to a base letter.
EXTRA_FOLDS = {"Ø": "O", "Đ": "D", "Ł": "L"}
# Letters that fold to two letters.
WIDE_FOLDS = {"Æ": "AE", "Œ": "OE"}
# Letters kept as they are.
KEPT = {"Ŋ", "Ŧ"}


def _single_folds() -> tuple[str, str]:
    """(from, to) strings for ``translate``: upper-case Latin letters with diacritics to ASCII."""
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if ch != ch.upper() or ch in KEPT or ch in WIDE_FOLDS:
            continue
        if ch in EXTRA_FOLDS:
            src.append(ch)
            dst.append(EXTRA_FOLDS[ch])
            continue
        base = unicodedata.normalize("NFKD", ch)
        letters = [c for c in base if not unicodedata.combining(c)]
        if len(letters) == 1 and letters[0].isascii() and letters[0].isalpha() and letters[0] != ch:
            src.append(ch)
            dst.append(letters[0].upper())
    return "".join(src), "".join(dst)


_FROM, _TO = _single_folds()


def fold_key(col: Column) -> Column:
    """Upper-case ASCII-folded form of a name (the search term built from it).

    Letters with diacritics fold alike whether written as one character or as a letter and combining marks.
    """
    out = F.regexp_replace(F.upper(col), r"\p{M}+", "")
    for wide, repl in WIDE_FOLDS.items():
        out = F.replace(out, F.lit(wide), F.lit(repl))
    return F.translate(out, _FROM, _TO)
