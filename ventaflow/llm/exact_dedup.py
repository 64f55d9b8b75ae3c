"""Exact deduplication of whole texts by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks of the whole
corpus are sorted and numbered, so equal blocks, and only those, share one
integer name. Adjacent names of a text are then paired, the distinct pairs are
numbered in turn, and so on until one name is left per text: two texts have the
same final name exactly when they are equal, with no trust in hash values.

Blocks are looked up by a 128-bit key. A key that occurs once needs no look at
the text; the texts behind all other keys are compared, after copies have been
merged inside each task, and a key found to stand for two blocks is replaced.
So only texts that may have a copy are shuffled, and later steps move integers.

Edge cases: a null text counts as empty, and all empty texts are equal; rows
with a null or repeated id stay separate rows; an empty table gives an empty
result; columns other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventaflow.llm.kept_rows import keep_rows
from ventaflow.operators.lookup import sized_broadcast
from ventaflow.session import materialize

#: The ASCII white-space characters, which do not count when texts are compared.
WHITE_SPACE = " \n\t\r\x0b\x0c"
BLOCK_CHARS = 16_384


def without_white_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def text_blocks(text: Column, block_chars: int = BLOCK_CHARS) -> Column:
    """The text cut into blocks of ``block_chars`` code points; one empty block for an empty text."""
    return F.when(F.octet_length(text) <= block_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )


def block_key(block: Column, attempt: int) -> Column:
    """A 128-bit stand-in for a block, different for each attempt."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), block).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("b"))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Sorted integer names for distinct rows; a task that runs again gives the same ones."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame, rows: DataFrame, key_of: Callable[[Column], Column], block_chars: int) -> DataFrame | None:
    """A name for each distinct block (``key``, ``name``), or null if a key stands for two.

    ``rows`` has the keys of every text's blocks beside the text's hash.
    """
    keys = materialize(rows.select(F.explode("keys").alias("key")).groupBy("key").count(), "block-keys")
    shared = keys.where("count > 1").select("key")
    wanted = rows.select("text_hash", F.explode("keys").alias("key")).join(shared, "key", "left_semi").select("text_hash").distinct()
    wanted = sized_broadcast(materialize(wanted, "shared-texts"))
    blocks = texts.join(wanted, "text_hash", "left_semi").select(F.explode(text_blocks(F.col("text"), block_chars)).alias("block")).distinct()
    names = materialize(_numbered(blocks, "block").select(key_of(F.col("block")).alias("key"), "name"), "block-names")
    if not names.groupBy("key").count().where("count > 1").isEmpty():
        return None
    single = _numbered(keys.where("count = 1").join(names, "key", "left_anti").select("key"), "key")
    return names.unionByName(single.select("key", (-2 - F.col("name")).alias("name")))


def name_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    key: Callable[[Column, int], Column] = block_key,
) -> DataFrame:
    """One row per document with its collision-free identity ``(level, name)``.

    Columns: ``row`` (unique per input row), ``id``, ``chars`` (code points of
    the original text), ``text_hash`` (of the original text), ``text_sha256`` (of
    the text without white space), ``level`` and ``name``.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        F.xxhash64(text_col).alias("text_hash"),
        without_white_space(F.col(text_col)).alias("text"),
    )
    names, attempt = None, 0
    while names is None:
        def key_of(block: Column, attempt: int = attempt) -> Column:
            return key(block, attempt)

        rows = texts.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "chars",
            "text_hash",
            F.sha2(F.col("text"), 256).alias("text_sha256"),
            F.transform(text_blocks(F.col("text"), block_chars), lambda block: key_of(block)).alias("keys"),
        )
        rows = materialize(rows, "texts")
        names = _block_names(texts, rows, key_of, block_chars)
        attempt += 1
    names = materialize(names, "block-names")
    level = 0
    now = rows.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "key")).join(names, "key")
    now = materialize(now.select("row", "n", "pos", "name"), "names")
    done = now.where("n = 1").select("row", F.lit(level).alias("level"), "name")
    while not now.where("n > 1").isEmpty():
        level += 1
        pairs = now.where("n > 1").groupBy("row", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = materialize(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        now = materialize(pairs.join(names, ["left", "right"]).select("row", "n", "pos", "name"), "names")
        done = done.unionByName(now.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
    return rows.drop("keys").join(done, "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every document the one that stays for its text.

    Of equal texts the row with the most code points stays, then the smallest
    id (null last), then any one of fully equal rows. Columns: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_hash``.
    """
    named = materialize(name_texts(docs, id_col, text_col, block_chars), "named-texts")
    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull().alias("none"), F.col("id"), F.col("row"))).alias("best")
    groups = materialize(named.groupBy("level", "name").agg(best, F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias("doc_id"),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text no better row has, with all their columns."""
    return keep_rows(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
