"""User-supplied cleaning functions and predicates.

A function written with the Column API runs as a native expression. An
opaque Python function of plain values is wrapped in a vectorized UDF
(Arrow batches, one call per batch), never a row-at-a-time UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def python_converter(fn: Callable[[object], object], return_type: str | T.DataType = "string") -> Callable[[Column], Column]:
    """Wrap a per-value Python function as an Arrow UDF.

    The function gets plain Python values, integers as integers, and is not
    called for nulls, which stay null.
    """
    kind = to_arrow_type(T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def convert(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], kind)

    return convert


def apply_converters(
    df: DataFrame, converters: Mapping[str | int, Callable[[Column], Column]] | Sequence[Callable[[Column], Column] | None]
) -> DataFrame:
    """Apply a converter per column, by name or by position.

    A mapping may use names or 0-based positions; a sequence gives one
    converter (or None) per column and must match the width of the table.
    """
    if not isinstance(converters, Mapping):
        if len(converters) != len(df.columns):
            raise ValueError(f"{len(converters)} converters for {len(df.columns)} columns")
        converters = {i: fn for i, fn in enumerate(converters) if fn is not None}
    named = {}
    for key, fn in converters.items():
        name = df.columns[key] if isinstance(key, int) else key
        if name not in df.columns:
            raise ValueError(f"no column {name!r}")
        named[name] = fn(F.col(name))
    return df.withColumns(named)


def python_predicate(fn: Callable[..., bool]) -> Callable[..., Column]:
    """Wrap a Python predicate of one or more plain values as a boolean
    Arrow UDF; a None result counts as false."""

    @F.arrow_udf("boolean")
    def pred(*cols: pa.Array) -> pa.Array:
        return pa.array([bool(fn(*row)) for row in zip(*[c.to_pylist() for c in cols], strict=True)], pa.bool_())

    return pred


def filter_custom(df: DataFrame, columns: Sequence[str], predicate: Callable[..., Column]) -> DataFrame:
    """Rows for which ``predicate`` over the listed columns holds."""
    return df.where(F.coalesce(predicate(*[F.col(c) for c in columns]), F.lit(False)))
