"""One name for all spellings of the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import repaired_text


def one_name(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Maps every distinct ``text`` to the ``name`` of its class, with the number of ``rows`` that have the text.

    Texts are one class when they are equal after repairing wrongly decoded
    letters, leaving letter case aside. Its name is the repaired form with the most
    rows, the first in order of code points if several have as many. Rows are
    counted per text before anything else, so a text that fills a third of the
    table is one row from there on.
    """
    counted = texts.where(F.col(text).isNotNull()).groupBy(text).agg(F.count(F.lit(1)).alias("rows"))
    forms = counted.withColumn("form", repaired_text(text)).withColumn("class", F.lower("form"))
    by_form = forms.groupBy("class", "form").agg(F.sum("rows").alias("form_rows"))
    names = by_form.groupBy("class").agg(F.min_by("form", F.struct(-F.col("form_rows"), F.col("form"))).alias(name))
    return forms.join(names, "class").select(text, name, "rows")
