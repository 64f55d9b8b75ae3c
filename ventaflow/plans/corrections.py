"""Finding out why totals are wrong: products without a mapping, offices under
several names, misread amounts, and what a repeated upload changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, composite_key, meant
from ventaflow.operators.aggregate import exact_sum, whole_sum
from ventaflow.operators.enrich import normalize_products
from ventaflow.operators.lookup import lookup_replace, sized_broadcast
from ventaflow.operators.recode import resolve_chains
from ventaflow.operators.similar_keys import nearest_keys
from ventaflow.operators.spellings import one_name
from ventaflow.plans.common import loaded, lookups, raw
from ventaflow.session import materialize
from ventaflow.sources.extracts import data_lines
from ventaflow.sources.tables import read_table
from ventaflow.sources.uploads import sales_feeds, sales_lines
from ventaflow.spec import ACTUAL, DIRECT, FEEDS, LINE_KEY, MEASURES, PRODUCT, PURCHASES, STREET


def _all_feeds(part) -> DataFrame:
    return reduce(DataFrame.unionByName, [part(spec) for spec in FEEDS.values()])


def suggest_product_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys without a lookup row, with the most similar known key and what they weigh."""
    products = lookups(spark, folder).products
    keys = _all_feeds(lambda spec: loaded(spark, folder, spec, [*PRODUCT, ACTUAL]).select(composite_key(PRODUCT).alias("clave"), ACTUAL))
    sums = keys.where(F.col("clave").isNotNull()).groupBy("clave").agg(F.count(F.lit(1)).alias("lines"), whole_sum(ACTUAL).alias("amount"))
    unmapped = materialize(sums.join(sized_broadcast(products.select("clave")), "clave", "left_anti"), "unmapped-keys")
    near = nearest_keys(unmapped, products, "clave", "fila")
    return unmapped.join(near, "clave").select("clave", "suggestion", "distance", "lines", "amount")


def office_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a sales office in purchases, direct sales and the customer lookup, with the office's one name."""
    offices = loaded(spark, folder, PURCHASES, ["oficina_venta"]).select("oficina_venta")
    offices = offices.unionByName(loaded(spark, folder, DIRECT, ["oficina_venta"]).select("oficina_venta"))
    offices = offices.unionByName(lookups(spark, folder).customers.select(F.col("oficina_ventas_ecom").alias("oficina_venta")))
    return one_name(offices, "oficina_venta", "office")


def with_live_codes(df: DataFrame, recodes: DataFrame, code: str) -> DataFrame:
    """``df`` with retired agent codes replaced by the end of their recode chain; codes that lead into a cycle stay."""
    live = resolve_chains(recodes).where(~F.col("cycle"))
    return lookup_replace(df, live, {code: "actual_codigo_ac"}, {code: "final_code"}, tag="live")


def recode_applied_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and street lines under their agents' live codes, so that both sides meet on the same agent."""
    lk = lookups(spark, folder)
    purchases = loaded(spark, folder, PURCHASES, ["cod_agente", "agente", "oficina_venta", *PRODUCT]).withColumn("feed", F.lit(PURCHASES.feed))
    street = loaded(spark, folder, STREET, ["cod_agente_comercial", *PRODUCT]).withColumnRenamed("cod_agente_comercial", "cod_agente")
    street = street.withColumn("feed", F.lit(STREET.feed))
    lines = purchases.unionByName(street, allowMissingColumns=True).withColumns(
        {"original_code": F.col("cod_agente"), "office": F.lit(None).cast("string")}
    )
    lines = with_live_codes(normalize_products(lines, lk.products), lk.recodes, "cod_agente")
    # Street lines name neither agent nor office, so both come from the lookup.
    lines = lookup_replace(
        lines, lk.customers, {"cod_agente": "codigo_cliente"}, {"agente": "nombre_cliente", "office": "oficina_ventas_ecom"}, tag="cu"
    )
    office = F.when(F.col("feed") == STREET.feed, F.col("office")).otherwise(F.col("oficina_venta"))
    return lines.select("feed", *LINE_KEY, "original_code", "cod_agente", "agente", office.alias("oficina_venta"), *PRODUCT)


def misread_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and measure: amounts as loaded against what their text means."""
    def cells(spec) -> DataFrame:
        measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw")) for m in MEASURES]))
        lines = data_lines(raw(spark, folder, spec), spec, MEASURES).select("src_file", measures.alias("cell"))
        return lines.select(F.lit(spec.feed).alias("feed"), "src_file", "cell.*")

    amounts = _all_feeds(cells).withColumn("loaded", clean_amount("raw")).where(F.col("loaded").isNotNull())
    amounts = amounts.withColumn("intended", meant("raw", F.col("loaded")))
    return amounts.groupBy("feed", "src_file", "measure").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("intended") != F.col("loaded")).alias("misread"),
        exact_sum("loaded").cast("decimal(38,0)").alias("loaded_total"),
        # Eight decimals leave room for sums of as many amounts as a file can hold.
        F.sum(F.col("intended").cast("decimal(38,8)")).cast("double").alias("intended_total"),
    )


def upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each repeated upload of an extract changed against the one before it."""
    return changes_between_uploads(read_table(spark, folder, "upload_lines"))


def changes_between_uploads(lines: DataFrame) -> DataFrame:
    """Lines added and removed, and current-year totals before and after, per feed and repeated upload.

    Texts are counted per upload. Each count goes to its own upload as it is and
    to the next one with a minus, so one grouping gives the difference, and
    versions of a file are never joined line by line.
    """
    versions = materialize(lines.select("file_path", "received_at").distinct(), "uploads")
    by_time = Window.partitionBy("file_path").orderBy("received_at")
    versions = versions.select(
        "file_path", "received_at",
        F.lag("received_at").over(by_time).alias("previous_received_at"), F.lead("received_at").over(by_time).alias("next_received_at"),
    )
    data = sales_lines(lines).where(F.col("reason").isNull()).select("feed", "file_path", "received_at", "line_no", "line", ACTUAL).distinct()
    data = data.join(sized_broadcast(versions), ["file_path", "received_at"])

    def seen(at: str, sign: int):
        return F.struct(F.col(at).alias("received_at"), F.lit(sign).alias("sign"))

    amount = F.coalesce(clean_amount(ACTUAL), F.lit(0))
    seen_in = F.explode(F.array(seen("received_at", 1), seen("next_received_at", -1)))
    texts = data.select("feed", "file_path", "line", amount.alias("amount"), seen_in.alias("seen")).where(F.col("seen.received_at").isNotNull())
    texts = texts.groupBy("feed", "file_path", F.col("seen.received_at").alias("received_at"), "line").agg(
        F.sum("seen.sign").alias("more"),
        *[exact_sum(F.when(F.col("seen.sign") == sign, F.col("amount"))).alias(name) for name, sign in (("before", -1), ("after", 1))],
    )
    changes = texts.groupBy("feed", "file_path", "received_at").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("lines_removed"),
        F.sum("before").try_cast("bigint").alias("amount_before"),
        F.sum("after").try_cast("bigint").alias("amount_after"),
    )
    found = ["lines_added", "lines_removed"]
    repeated = versions.where(F.col("previous_received_at").isNotNull()).withColumn("feed", F.explode(sales_feeds("file_path")))
    out = repeated.join(changes, ["feed", "file_path", "received_at"], "left")
    nothing = F.col("lines_added").isNull()  # neither upload has a line that can be read
    return out.select(
        "feed", "file_path", "received_at", "previous_received_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in found],
        *[F.when(nothing, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c) for c in ("amount_before", "amount_after")],
    )
