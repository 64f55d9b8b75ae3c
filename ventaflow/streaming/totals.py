"""Running current-year purchase totals per office and month from a stream
of extract lines.

Lines may arrive more than once; streaming deduplication on the line key
keeps each file line once (its state lives in the checkpoint, in the RocksDB
state store, so it survives restarts and does not have to fit in memory).
The aggregation runs in update mode and every micro-batch appends the
changed totals, tagged with the batch id, through the exactly-once file
sink; the current totals are the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import clean_amount, clean_code, null_tokens
from ventaflow.operators.aggregate import whole_sum
from ventaflow.plans import sql_fragments as frag
from ventaflow.session import input_key, shared_dir
from ventaflow.sources.tables import read_table
from ventaflow.spec import ACTUAL, LINE_KEY, PURCHASES

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    # Every file or folder named <table>*.parquet is part of the stream.
    schema = read_table(spark, folder, PURCHASES.table).schema
    stream = spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{PURCHASES.table}*.parquet")
    lines = stream.where(F.col("src_line") > PURCHASES.header_lines).select(
        *LINE_KEY, "oficina_venta", "mes", ACTUAL
    )
    return lines.dropDuplicates(list(LINE_KEY))


def run_totals(spark: SparkSession, folder: str, root: str) -> None:
    """Fold every not-yet-seen purchases line into the totals, then stop."""
    root = root.rstrip("/")
    typed = _dedup_lines(spark, folder).select(
        null_tokens("oficina_venta").alias("oficina_venta"),
        clean_code("mes").alias("mes"),
        clean_amount(ACTUAL).alias("amount"),
    )
    totals = typed.where(F.col("oficina_venta").isNotNull() & F.col("mes").isNotNull()).groupBy(
        "oficina_venta", "mes"
    ).agg(
        whole_sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )

    # A micro-batch replayed after a failure appends the same rows again with
    # the same batch id; current_totals reads one row per key and batch, so
    # the replay changes nothing.
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{root}/changes")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{root}/checkpoints/totals")
        .trigger(availableNow=True)
    )
    # The setting holds for the whole session, so the session gets its own back.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer.start().awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest total per office and month."""
    df = spark.read.parquet(f"{root.rstrip('/')}/changes")
    latest = F.max(F.struct("batch_id", "amount", "lines")).alias("latest")
    return df.groupBy("oficina_venta", "mes").agg(latest).select("oficina_venta", "mes", "latest.amount", "latest.lines")


def running_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the folder's purchases lines into running totals (resuming from
    the checkpoint of an earlier run over the same files) and return them."""
    root = f"{shared_dir(spark)}/totals-{input_key([read_table(spark, folder, PURCHASES.table)])}"
    run_totals(spark, folder, root)
    return current_totals(spark, root)


# ---- DuckDB statement of what the query above returns --------------------

RUNNING_TOTALS_STREAM_SQL = frag.statement(
    [],
    "SELECT oficina_venta, mes, CAST(sum(coalesce(venta_nta_acum_anio_actual, 0)) AS BIGINT) AS amount, "
    "count(*) AS lines FROM load_purchases WHERE oficina_venta IS NOT NULL AND mes IS NOT NULL GROUP BY ALL",
)
