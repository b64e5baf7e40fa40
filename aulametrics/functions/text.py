"""Text comparison that ignores case and accents while white space counts.

Names, numbers and e-mails are compared by a folded form: accented Latin
letters are replaced by their base letter, combining marks vanish and everything
is lower-cased.  The accent table is derived from the Unicode decompositions of
all Latin letters.  Folding is one ``translate`` plus one ``lower``: both run
inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    marks = "".join(map(chr, range(0x0300, 0x0370)))  # without a counterpart, these are deleted
    return "".join(src) + marks, "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold(c: Column | str) -> Column:
    """Case- and accent-insensitive comparison key of a string column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(col, ACCENTED, UNACCENTED))


def fold_like(value: Column | str, pattern: Column | str) -> Column:
    """``value LIKE pattern`` ignoring case and accents.

    ``%`` and ``_`` in the pattern keep their wildcard meaning; a backslash is
    taken literally (it is doubled so that it is not read as an escape).
    """
    pat = fold(pattern)
    pat = F.regexp_replace(pat, r"\\", r"\\\\")
    return F.like(fold(value), pat)
