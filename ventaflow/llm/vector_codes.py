"""Compression of vectors into one byte per part, by codebooks of whole numbers.

Components are taken as whole numbers, ``floor(scale * x)``, and vectors are cut
into equal parts. Each part position has a codebook, refined round by round like
k-means; a vector's code names the nearest entry of every part.

Distances come from dictionaries of values. Components are whole numbers of a
narrow range, so a dimension of a batch holds few distinct ones. The squared
difference of each distinct value to every entry is tabulated once, and the
distance of a part is the sum of the rows that its values point to. Vectors are
never multiplied with entries, and all sums are exact.

Tasks return sums per entry, so the driver holds codebooks and nothing else.

Edge cases: vectors that are null or hold a null or a non-finite component are
left out; components beyond ``LIMIT`` whole units count as that limit; vectors
shorter than the longest one, or than whole parts, count as padded with zeros;
repeated rows are coded like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.operators.lookup import sized_broadcast
from ventaflow.session import materialize

#: Whole units up to which squared distances of a part stay within 64 bits.
LIMIT = 2**27
#: Vectors worked on at a time.
ROWS = 4096


def whole_components(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row a vector."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.clip(np.floor(scale * out), -LIMIT, LIMIT).astype(np.int64)


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance, as (vector, part) tables.

    ``codebooks`` is a (part, entry, component) table. Of equally near entries the first wins.
    """
    parts, entries, length = codebooks.shape
    codes, errors = np.zeros((2, len(values), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(values), entries), np.int64)
        for at in range(length):
            dictionary, place = np.unique(values[:, part * length + at], return_inverse=True)
            distances += ((dictionary[:, None] - codebooks[part, :, at]) ** 2)[place]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at : at + ROWS]


def refined(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, length = codebooks.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, length), np.int64)
        for block in _blocks(batches):
            values = whole_components(block["vector"], parts * length, scale)
            codes, _ = nearest_entries(values, codebooks)
            for part in range(parts):
                np.add.at(counts[part], codes[:, part], 1)
                np.add.at(totals[part], codes[:, part], values[:, part * length : (part + 1) * length])
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": pd.Series(list(totals[part, entry]), dtype=object)})

    found = vectors.mapInPandas(sums, "part int, entry int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(length)]
    out = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *exact).collect():  # a row per entry at most
        out[row["part"], row["entry"]] = [int(row[f"t{i}"]) // row["n"] for i in range(length)]
    return out


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with.

    Codebooks start as the parts of the vectors with the smallest ids. Columns:
    ``vec_id``; ``code``, two hexadecimal digits a part; ``error``, the squared
    distance between the vector and what its code stands for; ``label_error``,
    the sum of ``error`` over the vectors with the same label.
    """
    kind = table.schema[id_col].dataType.simpleString()
    label_kind = table.schema[label_col].dataType.simpleString()
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(F.col(vector_col).isNotNull()).where(sound)
    vectors = kept.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // parts))

    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = whole_components(pd.Series([r["vector"] for r in first], dtype=object), parts * length, scale)
    codebooks = start.reshape(-1, parts, length).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = refined(vectors.select("vector"), codebooks, scale)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            codes, errors = nearest_entries(whole_components(block["vector"], parts * length, scale), codebooks)
            digits = [bytes(row).hex() for row in codes.astype(np.uint8)]
            yield pd.DataFrame({"vec_id": block["vec_id"], "label": block["label"], "code": digits, "error": errors.sum(axis=1)})

    coded = vectors.mapInPandas(encode, f"vec_id {kind}, label {label_kind}, code string, error long")
    coded = materialize(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    out = coded.join(sized_broadcast(sums), F.col("label").eqNullSafe(F.col("of")))
    return out.select("vec_id", "code", "error", "label_error"), codebooks
