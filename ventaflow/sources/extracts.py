"""Loading sales extracts.

An extract arrives as one row per file line (``src_file``, ``src_line`` and the
raw text of every cell). Loading skips each file's title and header lines,
keeps every file line once, turns missing-value tokens into null and types
codes, month and amounts by the cleaning rules.

``read_delimited_lines`` builds that raw-line table from the ';'-delimited
text files themselves, numbering lines per file without sending a whole file
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import bare_amount, from_match, null_tokens, signed_int_match, written_number
from ventaflow.spec import LINE_KEY, MEASURES, FeedSpec


def data_lines(raw: DataFrame, spec: FeedSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """The file lines after the header lines, each (src_file, src_line) once.

    Copies of a line are identical, so any one may stand for it. The lines
    are hash-partitioned on the line key and copies dropped inside each
    partition: copies are rare, so a map-side partial dedup would sort every
    input split for little gain, while the shuffle itself spreads the later
    per-cell cleaning over all tasks. The key is close to unique, so no
    partition can be hot.

    Copies are identical, so ``min`` of each column picks the one value. It
    is deterministic (``first`` is not), which lets Spark reuse this shuffle
    when a plan reads the loaded table twice, and unused columns are still
    pruned away.

    A caller that names the ``columns`` it needs gets the distinct lines of
    those alone: a hash aggregate without a sort, and later filters on them
    run before the shuffle.
    """
    if columns is not None:
        return raw.where(F.col("src_line") > spec.header_lines).select(*LINE_KEY, *columns).distinct()
    lines = raw.where(F.col("src_line") > spec.header_lines).repartition(*LINE_KEY)
    rest = [c for c in lines.columns if c not in LINE_KEY]
    return lines.groupBy(*LINE_KEY).agg(*[F.min(c).alias(c) for c in rest])


def typed(lines: DataFrame, spec: FeedSpec, decimals: bool = False) -> DataFrame:
    """Apply the cleaning rules to raw cells, keeping the column order.

    With ``decimals``, amounts are read as they are meant, to eight decimals and
    with every form of minus, instead of as whole units.

    Two projections: the first extracts each numeric cell's signed-integer
    match once, the second derives the value from it. The optimizer keeps
    the match as its own column because it is used several times, so each
    cell costs one regular-expression evaluation.
    """
    columns = [c for c in spec.columns if c in lines.columns]
    numeric = [c for c in columns if c in MEASURES or c in spec.codes]
    matched = {f"__m_{c}": signed_int_match(c, amount=c in MEASURES) for c in numeric}
    if decimals:
        matched |= {f"__b_{c}": bare_amount(c) for c in numeric if c in MEASURES}
    matched = lines.withColumns(matched)

    def exact(c: str, value: Column) -> Column:
        whole = value.cast("decimal(28,8)")
        written = F.coalesce(written_number(F.col(f"__b_{c}")).cast("decimal(28,8)"), whole)
        # A cell that is nothing but its match is a whole number already.
        return F.when(F.col(c) == F.col(f"__m_{c}"), whole).when(value.isNotNull(), written)

    cols = [F.col(c) for c in LINE_KEY]
    for c in columns:
        if c in numeric:
            value = from_match(c, f"__m_{c}", amount=c in MEASURES)
            cols.append((exact(c, value) if decimals and c in MEASURES else value).alias(c))
        else:
            cols.append(null_tokens(c).alias(c))
    return matched.select(*cols)


def load_extract(
    raw: DataFrame, spec: FeedSpec, columns: Sequence[str] | None = None, decimals: bool = False
) -> DataFrame:
    """Data lines of an extract, once each, with typed codes and amounts; of all columns or the named ones.
    ``decimals`` as in ``typed``."""
    return typed(data_lines(raw, spec, columns), spec, decimals)


def load_lines(raw: DataFrame, spec: FeedSpec, decimals: bool = False) -> DataFrame:
    """The same lines as ``load_extract`` gives, but copies of a line may still be there.

    For sums, which drop the copies where they shuffle anyway (``sum_lines``)."""
    return typed(raw.where(F.col("src_line") > spec.header_lines), spec, decimals)


def bad_amount_lines(loaded: DataFrame) -> DataFrame:
    """Loaded lines with an amount that cleaned to null (unparseable text)."""
    bad = F.lit(False)
    for m in MEASURES:
        bad = bad | F.col(m).isNull()
    return loaded.where(bad).select(*LINE_KEY, F.lit("monto invalido").alias("description"))


#: A separator and the cell after it; a cell in quotes may hold separators and doubled quotes.
CELL = r';("(?:[^"]++|"")*+"|[^";][^;]*+|)'


def split_cells(line: Column) -> tuple[Column, Column]:
    """The cells of a ';'-separated line (null where empty), and whether all of it could be read."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(CELL), F.lit(1))

    def value(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.char_length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(cell.startswith('"'), inner).otherwise(cell), F.lit(""))

    cells = F.transform(raw, value)
    return cells, F.char_length(F.array_join(raw, ";")) == F.char_length(line)


def numbered_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Every line of text files, blank ones too, with its number in its file.

    Columns: ``src_file``, ``src_line`` (from 1), ``line`` (the bytes as they
    are), ``modified_at``.

    Line numbers come from the order of lines inside each input split: a
    split's lines are contiguous in its task, so the row id minus the split's
    smallest id is the line's offset in the split, and a small aggregate of
    split sizes gives each split's first line. No file is gathered into one
    task.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    lines = reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("src_file", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    numbered = lines.join(splits.drop("n"), ["src_file", "block"])
    return numbered.select(
        "src_file", (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("src_line"), "line", "modified_at"
    )


def read_delimited_lines(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], encoding: str = "UTF-8", recursive: bool = False
) -> DataFrame:
    """Read ';'-delimited text files as a raw-line table.

    Result: ``src_file``, ``src_line`` (line number in its file) and one string
    column per entry of ``columns``, taken by position. Header lines are kept as
    data; ``load_extract`` drops them by line number.
    """
    lines = numbered_lines(spark, paths, recursive)
    line = F.col("line") if encoding == "UTF-8" else F.decode(F.col("line").cast("binary"), encoding)
    parsed = lines.select("src_file", "src_line", split_cells(line)[0].alias("cells"))
    return parsed.select("src_file", "src_line", *[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(columns)])
