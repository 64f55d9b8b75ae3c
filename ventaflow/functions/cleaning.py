"""Cleaning rules for raw extract cells, as native Spark expressions.

Extract cells arrive as raw text. Codes and months become integers, amounts
become whole currency units, and a few spreadsheet spellings of "missing"
become null. All rules are Catalyst expressions, so they run inside
whole-stage code generation with no Python worker.

Each rule is one small expression with a single regular-expression extract
per cell. For a named column it is built from SQL text (one parse instead of
one gateway call per literal); for an arbitrary Column the same rule is built
with the Column API.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet exports use for a missing value; a cell equal to
# one of these (exactly) is read as null.
MISSING_TOKENS = ("N/A", "#N/A", "NA", "NULL", "null", "NaN", "nan", "n/a", "None", "<NA>")

# The first run of minus signs followed by digits.
_SIGNED_INT = "-*[0-9]+"
# As one array: a list of comparisons per cell makes the code generated for a scan too long for the JVM to compile.
_TOKENS_SQL = "array(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"
_TOKEN_BYTES = max(len(t.encode()) for t in MISSING_TOKENS)
_NULL = "CAST(NULL AS BIGINT)"
_ZERO = "CAST(0 AS BIGINT)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _is_token_sql(text: str) -> str:
    """SQL telling whether ``text`` is a missing-value token. Longer text, which most cells hold, isn't compared."""
    return f"octet_length({text}) <= {_TOKEN_BYTES} AND array_contains({_TOKENS_SQL}, {text})"


def _without_marks_sql(text: str) -> str:
    """SQL for an amount's text without '.' and ','. Unlike ``translate``, ``replace`` hands text without marks on as it is."""
    return f"replace(replace({text}, '.', ''), ',', '')"


def _signed_int_sql(text: str, blank: str) -> str:
    """SQL for the first signed integer in ``text``: ``blank`` for null or
    empty text, 0 when there are no digits, null for two or more '-' or a
    64-bit overflow. The sign count is read off the single regex match."""
    m = f"regexp_extract({text}, '{_SIGNED_INT}', 0)"
    return (
        f"CASE WHEN {text} IS NULL OR {text} = '' THEN {blank} "
        f"WHEN {m} = '' THEN {_ZERO} "
        f"WHEN startswith({m}, '--') THEN {_NULL} "
        f"ELSE try_cast({m} AS BIGINT) END"
    )


def _signed_int(text: Column, blank: Column) -> Column:
    m = F.regexp_extract(text, _SIGNED_INT, 0)
    return (
        F.when(text.isNull() | (text == ""), blank)
        .when(m == "", F.lit(0).cast("bigint"))
        .when(m.startswith("--"), F.lit(None).cast("bigint"))
        .otherwise(m.try_cast("bigint"))
    )


def null_tokens(c: str | Column) -> Column:
    """The cell text, with the missing-value tokens turned into null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_is_token_sql(_ident(c))} THEN NULL ELSE {_ident(c)} END")
    return F.when(~c.isin(*MISSING_TOKENS) | c.isNull(), c)


def clean_code(c: str | Column) -> Column:
    """Code or month text to an integer.

    Null, empty or a missing-value token gives null. Otherwise the first run of
    '-' signs followed by digits is read, one '-' negating; no digits gives 0;
    two or more '-' or a value outside 64 bits gives null. Dots and commas are
    kept, so '03.2026' reads as 3 and 'AC-0042' as -42.
    """
    if isinstance(c, str):
        x = _ident(c)
        return F.expr(f"CASE WHEN {_is_token_sql(x)} THEN {_NULL} ELSE {_signed_int_sql(x, _NULL)} END")
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("bigint")).otherwise(
        _signed_int(c, F.lit(None).cast("bigint"))
    )


def clean_amount(c: str | Column) -> Column:
    """Amount text to whole currency units.

    Every '.' and ',' is removed first (both are read as thousand marks), then
    the code rule applies, except that null, empty, a token or text without
    digits gives 0. '1.234,56' reads as 123456 and '(1.200)' as 1200.
    """
    if isinstance(c, str):
        return F.expr(_signed_int_sql(_without_marks_sql(_ident(c)), _ZERO))
    return _signed_int(F.translate(c, ".,", ""), F.lit(0).cast("bigint"))


def signed_int_match(c: str | Column, amount: bool) -> Column:
    """The first run of '-' signs and digits of a cell ('' when none), after
    removing '.' and ',' for amounts. Computing it once per cell lets a
    table-wide cleaning evaluate one regular expression per cell."""
    if isinstance(c, str):
        x = _without_marks_sql(_ident(c)) if amount else _ident(c)
        return F.expr(f"regexp_extract({x}, '{_SIGNED_INT}', 0)")
    text = F.translate(c, ".,", "") if amount else c
    return F.regexp_extract(text, _SIGNED_INT, 0)


def from_match(c: str, match: str, amount: bool) -> Column:
    """The cleaned value of the named cell ``c`` given its ``signed_int_match``
    column ``match``.

    No missing-value token holds a digit, so the cell itself only matters where
    nothing matched."""
    x, m = _ident(c), _ident(match)
    if amount:
        blank = f"WHEN {m} IS NULL OR {m} = '' THEN {_ZERO}"
    else:
        blank = f"WHEN {m} = '' THEN CASE WHEN {x} = '' OR {_is_token_sql(x)} THEN {_NULL} ELSE {_ZERO} END"
    return F.expr(f"CASE {blank} WHEN startswith({m}, '--') THEN {_NULL} ELSE try_cast({m} AS BIGINT) END")


def clean_text(c: str | Column) -> Column:
    """Text with null replaced by the empty string; other text unchanged."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def composite_key(cols: Iterable[str | Column]) -> Column:
    """Concatenation with no separator; null when any part is null."""
    return F.concat(*[_col(c) for c in cols])


def squeezed(c: str | Column) -> Column:
    """Text in lower case without white space, for comparing keys."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)\s+", ""))


def repaired_text(c: str | Column) -> Column:
    """Text without the damage of reading UTF-8 as Latin-1, and without white space around it.

    If the letters, written as Latin-1 bytes, make up valid UTF-8, those bytes are
    read again: 'MontaÃ±a' gives 'Montaña'. Other text stays as it is.
    """
    text = _col(c)
    fits = text.rlike(r"\A[\x00-\xFF]*\z")
    again = F.when(fits, F.try_validate_utf8(F.encode(F.when(fits, text), "ISO-8859-1").cast("string")))
    return F.regexp_replace(F.coalesce(again, text), r"(?U)\A\s+|\s+\z", "")


#: Digits, plain or in groups of three parted by dots, then decimals after a comma.
_NUMBER = r"(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]+)?"


def bare_amount(c: str | Column) -> Column:
    """An amount's text without '$' and white space."""
    return F.regexp_replace(_col(c), r"(?U)[$\s]", "")


def intended_amount(c: Column) -> Column:
    """The number that an amount's text means, with decimals and sign; null if it isn't written as a number.

    '$' and white space don't count. A minus in front, a minus behind or round
    brackets make it negative. At most 18 decimals are kept.
    """
    return written_number(bare_amount(c))


def written_number(text: Column) -> Column:
    """``intended_amount`` of a ``bare_amount``."""
    value = F.translate(text, ",.()-", ".").try_cast("decimal(38,18)")
    signed = F.when(text.startswith("-") | text.startswith("(") | text.endswith("-"), -value).otherwise(value)
    return F.when(text.rlike(rf"\A(?:-?{_NUMBER}|{_NUMBER}-|\({_NUMBER}\))\z"), signed)


def meant(c: str | Column, loaded: Column) -> Column:
    """``intended_amount`` of a cell, or the ``loaded`` amount where there is none; null where that is null."""
    return F.when(loaded.isNotNull(), F.coalesce(intended_amount(_col(c)), loaded.cast("decimal(38,18)")))
