"""Name matching: full names, accent- and case-insensitive folding, LIKE patterns.

Search in the reports is ``LIKE '%text%'`` under a case- and accent-insensitive
collation. Spark has no LIKE under such a collation, so both the column and the
search text are folded one character for one character, which keeps ``_``
(exactly one character) meaningful, and then compared with a plain LIKE.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _latin_fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition starts with a Latin letter, and that letter.

    Built from the Unicode database by rule (about 500 characters of the Basic
    Multilingual Plane), e.g. "á" -> "a", "ç" -> "c", "ǣ" -> "æ".
    """
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base = decomposed[0]
        if unicodedata.category(base).startswith("L") and unicodedata.name(base, "").startswith("LATIN "):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _latin_fold_table()

# Java's String.toLowerCase, which Spark's lower() uses, lower-cases a word-final
# capital sigma to "ς" and "İ" to "i" plus a combining dot. Folding lower-cases
# one character at a time, so these two are mapped first: capital sigma, dotted I.
_PER_CHARACTER_LOWER_FROM = "Σİ"
_PER_CHARACTER_LOWER_TO = "σi"


def fold(col: Column | str) -> Column:
    """Comparison key that ignores case and accents on Latin letters.

    Lower-cases each character, then replaces each character whose canonical
    decomposition starts with a Latin letter by that letter. Combining marks,
    spaces and other scripts stay, and nothing is trimmed or normalized.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.translate(c, _PER_CHARACTER_LOWER_FROM, _PER_CHARACTER_LOWER_TO)
    return F.translate(F.lower(c), FOLD_FROM, FOLD_TO)


def fold_text(text: str) -> str:
    """The same fold as :func:`fold`, applied to a Python string (a search parameter)."""
    lowered = "".join(ch.lower() if ch not in _PER_CHARACTER_LOWER_FROM
                      else _PER_CHARACTER_LOWER_TO[_PER_CHARACTER_LOWER_FROM.index(ch)]
                      for ch in text)
    table = str.maketrans(FOLD_FROM, FOLD_TO)
    return lowered.translate(table)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l_)


def contains_pattern(text: str) -> str:
    """LIKE pattern for "contains ``text``" with the text's own wildcards kept.

    The text is folded and wrapped in ``%...%``. ``%`` and ``_`` stay wildcards;
    a backslash makes the next character literal. A backslash before any other
    character is dropped, since Spark rejects such escapes while the source
    database reads ``\\a`` as ``a``.
    """
    wrapped = "%" + fold_text(text) + "%"
    out: list[str] = []
    i = 0
    while i < len(wrapped):
        ch = wrapped[i]
        if ch == "\\":
            nxt = wrapped[i + 1] if i + 1 < len(wrapped) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def name_matches(col: Column | str, text: str) -> Column:
    """True where the folded value contains the folded search text (LIKE semantics)."""
    return fold(col).like(contains_pattern(text))
