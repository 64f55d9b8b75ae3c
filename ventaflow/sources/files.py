"""Delimited text reports and alert files.

Reports are ','-delimited with a header, alert files ';'-delimited, both in
Latin-1 as the downstream spreadsheet tools expect. Spark writes a folder of
part files, one per task, so writing scales with the cluster; nothing is
gathered into one task. Doubles are written as fixed-point decimals (not
scientific notation), quotes are escaped by doubling, and white space is
kept as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATIN1 = "ISO-8859-1"


def _printable(df: DataFrame, scale: int = 6) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.col(f.name).cast(f"decimal(38,{scale})").alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.concat_ws(",", F.col(f.name).cast("array<string>")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = LATIN1,
    header: bool = True,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write ``df`` as delimited text into a new folder ``path``, optionally
    one sub-folder per value of ``partition_by``.

    The folder must not exist: earlier outputs are never replaced.
    """
    w = _printable(df).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    (
        w
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_report(df: DataFrame, path: str) -> None:
    """A report: ',' separated, header, Latin-1."""
    write_delimited(df, path, sep=",")


def write_alerts(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("feed",)) -> None:
    """Alert files: ';' separated, header, Latin-1, one folder per feed."""
    write_delimited(df, path, sep=";", partition_by=partition_by)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = LATIN1,
    schema: str | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a header (a folder written by
    ``write_delimited``, or any CSV/TXT files). Columns are text unless a
    schema is given or ``infer`` asks Spark to infer types (an extra pass
    over the data). ``multi_line`` allows line breaks inside quoted texts; each
    file is then read by one task."""
    r = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
    )
    if schema:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def written_rows(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """One row with the number of data rows in a folder written by ``write_delimited``.

    Header lines don't count, and a text with line breaks is still one row."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return read_delimited(spark, path, sep, schema=schema, multi_line=True).agg(F.count(F.lit(1)).alias("rows"))
