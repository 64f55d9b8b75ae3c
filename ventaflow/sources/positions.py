"""Positional access: columns by position and line ranges of files, for
sheets whose headers are not trusted, and tables built from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns at the given 0-based positions, in that order."""
    return df.select(*[df.columns[i] for i in positions])


def select_from(df: DataFrame, name: str) -> DataFrame:
    """A column and every column after it."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    return df.select(*df.columns[df.columns.index(name):])


def line_range(
    df: DataFrame, first_line: int, stop_line: int | None = None, line_col: str = "src_line"
) -> DataFrame:
    """Lines ``first_line <= line < stop_line`` of every file (half-open, as
    file line numbers start at 1). A filter on the line number, so it is
    pushed into the scan."""
    cond = F.col(line_col) >= first_line
    if stop_line is not None:
        cond = cond & (F.col(line_col) < stop_line)
    return df.where(cond)


def column_range(df: DataFrame, start: int, stop: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``start <= position < stop`` (after any ``keep`` columns)."""
    cols = [c for c in df.columns if c not in keep]
    return df.select(*keep, *cols[start:stop])


def from_rows(spark: SparkSession, rows: Sequence[Sequence[object]], columns: Sequence[str], schema: str | None = None) -> DataFrame:
    """A table from literal rows; every row must have one value per column."""
    for i, r in enumerate(rows):
        if len(r) != len(columns):
            raise ValueError(f"row {i} has {len(r)} values for {len(columns)} columns")
    if schema is None:
        schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r) for r in rows], schema)
