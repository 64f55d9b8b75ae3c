"""Taking decisions on documents back to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.operators.lookup import sized_broadcast
from ventaflow.session import materialize


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``decisions`` keeps, with all their columns.

    ``decisions`` has a row per document: ``doc_id``, ``text_hash`` (``xxhash64``
    of the text) and ``kept``. Of rows equal in id and text one stays at most.
    The text is shuffled only if the kept keys are too many to broadcast.
    """
    keys = decisions.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.max("kept").alias("_kept"), F.count("*").alias("_rows")
    )
    keys = materialize(keys.where("_kept"), "kept-rows")
    same = (F.xxhash64(docs[text_col]) == F.col("_hash")) & docs[id_col].eqNullSafe(F.col("_id"))
    out = docs.join(sized_broadcast(keys.where("_rows = 1").select("_id", "_hash")), same, "left_semi")
    repeated = keys.where("_rows > 1").select("_id", "_hash")
    if repeated.isEmpty():
        return out
    return out.unionByName(docs.join(sized_broadcast(repeated), same, "left_semi").dropDuplicates([id_col, text_col]))
