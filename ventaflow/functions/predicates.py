"""Row predicates: comparisons, patterns and flags as boolean Columns.

Null handling follows the tables' convention: a comparison against a missing
value is false, except "differs from", where a missing value counts as
different. Every predicate here is never null unless stated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import _col

# Comparison names accepted by compare() and compound().
_OPS: dict[str, Callable[[Column, object], Column]] = {
    "equal": lambda c, v: c == v,
    "diff": lambda c, v: ~c.eqNullSafe(v),
    "less": lambda c, v: c < v,
    "more": lambda c, v: c > v,
}


def _false_if_null(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def compare(c: str | Column, op: str, value: object) -> Column:
    """One comparison against a constant: equal, diff, less or more.

    'diff' treats a null cell as different; the others treat it as false.
    """
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}; expected one of {sorted(_OPS)}")
    return _false_if_null(_OPS[op](_col(c), value))


def compound(c: str | Column, ops: str | Sequence[str], value: object, how: str = "or") -> Column:
    """Several comparisons of one column against one value, joined by OR or AND.

    ``ops`` may be a list or a name such as 'equal_or_less' / 'more_and_diff'.
    """
    if isinstance(ops, str):
        for joiner in ("_or_", "_and_"):
            if joiner in ops:
                how = joiner.strip("_")
                ops = ops.split(joiner)
                break
        else:
            ops = [ops]
    preds = [compare(c, op, value) for op in ops]
    out = preds[0]
    for p in preds[1:]:
        out = (out | p) if how == "or" else (out & p)
    return out


def matches(c: str | Column, pattern: str, ignore_case: bool = True) -> Column:
    """Unanchored regular-expression search; a null cell does not match."""
    flags = "(?iu)" if ignore_case else ""
    return _false_if_null(_col(c).rlike(flags + pattern))


def criteria(rules: Sequence[Mapping[str | tuple[str, ...], Callable[..., Column]]]) -> Column:
    """OR across rules, AND within a rule.

    Each rule maps a column name (or a tuple of names) to a function of those
    Columns returning a boolean Column. A condition on a null value is false.
    """
    if not rules:
        raise ValueError("criteria needs at least one rule")
    out = None
    for rule in rules:
        conj = None
        for cols, fn in rule.items():
            names = (cols,) if isinstance(cols, str) else tuple(cols)
            p = _false_if_null(fn(*[F.col(n) for n in names]))
            conj = p if conj is None else (conj & p)
        out = conj if out is None else (out | conj)
    return out


def _blank(c: Column) -> Column:
    # trim() leaves tabs and other white space, so strip every \s character.
    return F.coalesce(F.regexp_replace(c.cast("string"), r"^\s+|\s+$", ""), F.lit("")) == ""


def all_blank(cols: Iterable[str | Column]) -> Column:
    """True when every listed cell is null or only white space."""
    preds = [_blank(_col(c)) for c in cols]
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def empty_or_zero(cols: Iterable[str | Column]) -> Column:
    """True when every listed raw cell is null, blank or the text '0' once
    surrounding white space is removed. '0,00' or '-0' do not count."""
    out = None
    for c in cols:
        stripped = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
        p = F.coalesce(stripped.isin("", "0"), F.lit(True))
        out = p if out is None else (out & p)
    return out


def starts_with_any(c: str | Column, prefixes: Sequence[str]) -> Column:
    """Case-sensitive prefix test on the stripped text; null gives false."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    out = F.lit(False)
    for p in prefixes:
        out = out | stripped.startswith(p)
    return _false_if_null(out)


def contains_any(c: str | Column, terms: Sequence[str]) -> Column:
    """Literal substring test ignoring case; null gives false."""
    low = F.lower(_col(c))
    out = F.lit(False)
    for t in terms:
        out = out | low.contains(t.lower())
    return _false_if_null(out)


def not_contains_any(c: str | Column, terms: Sequence[str]) -> Column:
    """Negation of contains_any; null gives true."""
    return ~contains_any(c, terms)
