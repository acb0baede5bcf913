"""Text predicates and normalisations used by the reports and the search."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two phrases that mark a medical-hospital claims account.  They are
# matched exactly: the space after the slash and the missing accent matter.
CLAIMS_PHRASES = (
    "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS",
    "MEDICO HOSPITALAR",
)

_WHITESPACE = r"(?U)\s+"
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all(c: Column | str, phrases: tuple[str, ...] = CLAIMS_PHRASES) -> Column:
    """True when the text contains every phrase, in any order.

    Case, accents and spaces count.  NULL text gives NULL (a filter drops it).
    Each ``contains`` is pushed to the Parquet scan as a string predicate.
    """
    c = _col(c)
    out = None
    for phrase in phrases:
        term = c.contains(phrase)
        out = term if out is None else (out & term)
    return out


def is_claims_account(descricao: Column | str) -> Column:
    """Exact claims-account rule on an account description."""
    return contains_all(descricao, CLAIMS_PHRASES)


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter they decompose to.

    Derived from the Unicode canonical decomposition of the basic plane: a
    letter whose decomposition is one base letter plus combining marks maps to
    that base letter.
    """
    source, target = [], []
    for code in range(0x00C0, 0xD800):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


_ACCENTED, _BASE = _accent_table()


def strip_accents(c: Column | str) -> Column:
    """Text with accents removed, composed or decomposed."""
    no_marks = F.regexp_replace(_col(c), r"\p{M}", "")
    return F.translate(no_marks, _ACCENTED, _BASE)


def fold_loose(c: Column | str) -> Column:
    """Upper-cased, accent-free, white-space-free form of a text, for near matches."""
    return F.regexp_replace(F.upper(strip_accents(c)), _WHITESPACE, "")


def fold_loose_text(text: str) -> str:
    """The same folding as :func:`fold_loose`, for a Python string."""
    decomposed = unicodedata.normalize("NFD", text.upper())
    no_marks = "".join(x for x in decomposed if not unicodedata.combining(x))
    return "".join(no_marks.split())


def strip_whitespace(c: Column | str) -> Column:
    """Text with leading and trailing white space removed (any Unicode space)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def like_pattern(term: str, literal: bool = False) -> str:
    """A ``LIKE`` pattern matching text that contains ``term``.

    The term is bound as a value, never pasted into SQL.  A backslash always
    matches itself.  With ``literal=False`` a ``%`` in the term matches any run
    of characters and ``_`` any single character; with ``literal=True`` both
    match only themselves.
    """
    escaped = term.replace("\\", "\\\\")
    if literal:
        escaped = escaped.replace("%", "\\%").replace("_", "\\_")
    return f"%{escaped}%"


def like_pattern_col(term: Column | str, literal: bool = False) -> Column:
    """:func:`like_pattern` as a column expression over a column of terms."""
    escaped = F.replace(_col(term), F.lit("\\"), F.lit("\\\\"))
    if literal:
        escaped = F.replace(F.replace(escaped, F.lit("%"), F.lit("\\%")), F.lit("_"), F.lit("\\_"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))
