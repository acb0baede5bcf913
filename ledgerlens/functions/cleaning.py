"""Parsing and cleaning of text cells into typed values.

Every stored cell of the ledger and the registry is text, written the way the
source files had it.  These functions turn such text columns into typed
columns with built-in Spark expressions only, so they stay inside
whole-stage code generation.  Unreadable values become NULL instead of
failing the query (``try_cast`` / ``try_to_date`` under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value".  These are the tokens pandas reads as
# missing by default, which is how the source files were historically read.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Statement dates are written ISO first; some files write them day-first.
DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy")

# Monetary values are kept as decimal(18,2).
AMOUNT_TYPE = "decimal(18,2)"

# Label shown for a missing registry label in the rankings.
NOT_INFORMED = "NÃO INFORMADO"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def nullify_missing(c: Column | str) -> Column:
    """The cell, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_decimal_comma(c: Column | str, type_: str = AMOUNT_TYPE, strict: bool = False) -> Column:
    """Read a balance written with a decimal comma.

    Missing tokens give NULL.  Every ``,`` becomes ``.``, surrounding spaces
    are removed and the text is read as a number (an exponent is allowed),
    rounded half-up to the scale of ``type_``.  Text that is not a number,
    such as ``1.234,56`` or ``R$ 10,00``, and values beyond the precision
    give NULL, or fail the query with ``strict=True``.
    """
    c = _col(c)
    text = F.trim(F.replace(c, F.lit(","), F.lit(".")))
    # The cast would take off other white space as well.  As part of the first
    # condition the text is always needed, so Spark works it out only once.
    bare = (F.ascii(text) > 32) & (F.ascii(F.right(text, F.lit(1))) > 32)
    value = F.when(bare & ~is_missing(c), text.try_cast(type_))
    if not strict:
        return value
    unreadable = ~is_missing(c) & value.isNull()
    return F.when(unreadable, F.raise_error(F.concat(F.lit("unreadable amount: "), c)).cast(type_)).otherwise(value)


def parse_written_amount(c: Column | str, type_: str = AMOUNT_TYPE) -> Column:
    """Read a balance written for people: ``R$ 1.234,56``.

    Spaces and one ``R$`` are left out.  Digits are plain or split by ``.``
    into groups of three, and decimals follow a ``,``.  Anything else gives
    NULL.
    """
    text = F.regexp_replace(F.replace(_col(c), F.lit(" "), F.lit("")), r"(?s)^(.*?)R\$", "$1")
    number = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?\z"), number.try_cast(type_))


# Shape of the text each date format can read.  Checking the shape first
# keeps text of another shape away from the formatter, whose failures are
# slow, and ISO dates are read by the plain date cast, which is equally
# strict for text of that shape.
_DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "yyyy/M/d": r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z",
}


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS, strict: bool = False) -> Column:
    """Read a statement date: trimmed of spaces, first format that fits wins.

    Formats are strict, so ``31/02/2024``, ``2024-1-5`` and ``ontem`` give
    NULL; with ``strict=True`` such a present, non-missing value fails the
    query instead.
    """
    text = F.trim(_col(c))
    out = None
    for fmt in formats:
        value = text.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(text, fmt)
        shape = _DATE_SHAPES.get(fmt)
        fits = text.rlike(shape) if shape else value.isNotNull()
        out = F.when(fits, value) if out is None else out.when(fits, value)
    if strict:
        raw = _col(c)
        unreadable = ~is_missing(raw) & out.isNull()
        out = F.when(unreadable, F.raise_error(F.concat(F.lit("unreadable date: "), raw)).cast("date")).otherwise(out)
    return out


def trim_key(c: Column | str) -> Column:
    """Registration number with leading and trailing spaces removed.

    Only the space character is removed; tabs and other characters stay, so
    ``01`` and ``1`` remain different keys.
    """
    return F.trim(_col(c).cast("string"))


def fill_label(c: Column | str, label: str = NOT_INFORMED) -> Column:
    """The label, or a placeholder when it is NULL."""
    return F.coalesce(_col(c), F.lit(label))


def truncate_text(c: Column | str, length: int) -> Column:
    """The first ``length`` characters of the text."""
    return F.substring(_col(c), 1, length)


def bounded_int(c: Column | str) -> Column:
    """Integer text of a number truncated toward zero.

    The cell is trimmed and read as a number with a decimal point (an
    exponent is allowed).  NULL when unreadable or outside the signed 64-bit
    range.  ``4.0`` gives ``4`` and ``-4.9`` gives ``-4``.
    """
    number = F.trim(_col(c)).try_cast("decimal(38,18)")
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return whole.try_cast("bigint").cast("string")
