"""Settlement as Structured Streaming jobs over the decision queue.

Decisions are joined to their orders (static for the run) and to the opening
stock, then grouped by (id_product, id_store) into ``applyInPandasWithState``.
The state of a pair is its remaining stock, a single number read from the
stock row the first time the pair is seen and carried across micro-batches and
restarts; it never expires, and pairs without a stock row keep no state, so
state is bounded by the stock table.  Within a micro-batch a pair's decisions
are folded in (decided_at, seq) order; across micro-batches, in arrival order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from hopcart.operators.settlement import SETTLED_COLUMNS, fold_run
from hopcart.schemas import APPROVED, CANCELLED, FULFILLED, INSUFFICIENT, NO_STOCK_ROW, SKIPPED, STOCK_KEY
from hopcart.session import OwnTable, folder_exists
from hopcart.sources.messages import first_deliveries
from hopcart.sources.tables import Tables, table_path
from hopcart.streaming.common import StreamRun, batch_writer, event_time, read_queue

COPY_DELAY = "1 hour"

SETTLED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("id_product", T.StringType()), T.StructField("id_store", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("state", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("remaining", T.LongType()),
    T.StructField("decided_at", T.TimestampNTZType()),
])
_BALANCE = T.StructType([T.StructField("remaining", T.LongType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("id_product", T.StringType()), T.StructField("id_store", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("decided_at", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()), T.StructField("remaining", T.LongType()),
])
_BALANCE_ALERTED = T.StructType([T.StructField("remaining", T.LongType()), T.StructField("alerted", T.BooleanType())])


def _fold(pdf: pd.DataFrame, remaining: int | None):
    """Outcome, state and remaining stock of each decision of one pair, in order, and the stock
    left at the end; ``remaining`` is None for a pair without a stock row."""
    approved = (pdf["state"] == APPROVED).to_numpy(dtype=bool, na_value=False)
    outcomes = np.where(approved, NO_STOCK_ROW, SKIPPED).astype(object)
    states = pdf["state"].to_numpy(dtype=object, copy=True)
    left = pd.Series(pd.NA, index=range(len(pdf)), dtype="Int64")
    if remaining is not None:
        ok, after, remaining = fold_run(pdf["quantity"].to_numpy(dtype=np.int64)[approved], remaining)
        outcomes[approved] = np.where(ok, FULFILLED, INSUFFICIENT)
        states[approved] = np.where(ok, APPROVED, CANCELLED)
        left[approved] = after
    return outcomes, states, left.array, remaining


def _ordered(batches) -> pd.DataFrame:
    return pd.concat(list(batches), ignore_index=True).sort_values(["decided_at", "seq"], kind="mergesort")


def _settle_pair(key, batches, state):
    pdf = _ordered(batches)
    opening = pdf["opening"].iloc[0]
    has_stock = not pd.isna(opening)
    remaining = (state.get[0] if state.exists else int(opening)) if has_stock else None
    outcomes, states, left, remaining = _fold(pdf, remaining)
    if has_stock:
        state.update((remaining,))
    out = pdf[["seq", "order_id", "id_product", "id_store", "quantity"]].copy()
    out["state"], out["outcome"] = states, outcomes
    out["remaining"] = left
    out["decided_at"] = pdf["decided_at"].to_numpy()
    yield out


def _alert_pair(key, batches, state):
    pdf = _ordered(batches)
    opening = pdf["opening"].iloc[0]
    if pd.isna(opening):
        return
    remaining, alerted = (state.get if state.exists else (int(opening), False))
    outcomes, _, left, remaining = _fold(pdf, remaining)
    short = np.flatnonzero(outcomes == INSUFFICIENT)
    if len(short) and not alerted:
        alerted = True
        yield (pdf.iloc[short[:1]][["id_product", "id_store", "seq", "decided_at", "quantity"]]
               .assign(remaining=int(left[short[0]])))
    state.update((remaining, alerted))


def _decisions_on_orders(spark: SparkSession, root: str, landing: str | None, files_per_batch: int | None):
    """The decision stream (repeated rows dropped) joined to static orders and opening stock."""
    t = Tables(spark, root)
    orders = (first_deliveries(t.order_message)
              .select(F.col("id").alias("order_id"), *STOCK_KEY, "quantity").checkpoint(eager=True))
    opening = t.stock.select(*STOCK_KEY, F.col("quantity").alias("opening")).checkpoint(eager=True)
    decisions = (read_queue(spark, "decision", root, landing, files_per_batch)
                 .withColumn("__arrival", event_time("decided_at"))
                 .withWatermark("__arrival", COPY_DELAY)
                 .dropDuplicates(["seq", "__arrival"]))
    return (decisions.join(orders, "order_id").join(opening, list(STOCK_KEY), "left")
            .select("seq", "order_id", *STOCK_KEY, "quantity", "state", "decided_at", "opening"))


def settled_stream(spark: SparkSession, root: str, landing: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The streaming frame of settled decisions (not started)."""
    joined = _decisions_on_orders(spark, root, landing, files_per_batch)
    return joined.groupBy(*STOCK_KEY).applyInPandasWithState(
        _settle_pair, SETTLED_SCHEMA, _BALANCE, "append", GroupStateTimeout.NoTimeout)


def settle_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                  landing: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Settle decisions as they arrive, carrying each pair's stock balance across
    micro-batches and restarts; appends settled decisions to ``<out>/settled``."""
    run = StreamRun(spark, "settle_stream", out, checkpoint)
    query = (settled_stream(spark, root, landing, files_per_batch).writeStream.format("parquet")
             .option("path", f"{run.out}/settled").option("checkpointLocation", run.checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SETTLED_SCHEMA).parquet(f"{run.out}/settled").select(*SETTLED_COLUMNS)


def stockout_alert_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                          landing: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One alert per stock pair, the first time an approved decision cannot be covered
    by its remaining stock; the alerted flag lives in state, so no pair alerts twice."""
    run = StreamRun(spark, "stockout_alert_stream", out, checkpoint)
    joined = _decisions_on_orders(spark, root, landing, files_per_batch)
    alerts = joined.groupBy(*STOCK_KEY).applyInPandasWithState(
        _alert_pair, ALERT_SCHEMA, _BALANCE_ALERTED, "append", GroupStateTimeout.NoTimeout)
    query = (alerts.writeStream.format("parquet").option("path", f"{run.out}/alerts")
             .option("checkpointLocation", run.checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run.out}/alerts")


def _touched_rows(batch: DataFrame) -> DataFrame:
    attempts = batch.where(F.col("outcome").isin(FULFILLED, INSUFFICIENT))
    last = attempts.groupBy(*STOCK_KEY).agg(F.max(F.struct("decided_at", "seq", "remaining")).alias("l"))
    return last.select(*STOCK_KEY, F.col("l.remaining").alias("quantity"), F.col("l.seq").alias("last_seq"))


def stock_after_updates(spark: SparkSession, stock: DataFrame, out: str) -> DataFrame:
    """Every stock row with its latest written update (the opening quantity when untouched) and
    the seq of the last attempt at the pair."""
    if not folder_exists(spark, f"{out}/updates"):
        return stock.select(*STOCK_KEY, "quantity", F.lit(None).cast("bigint").alias("last_seq"))
    latest = spark.read.parquet(f"{out}/updates").groupBy(*STOCK_KEY).agg(F.max(F.struct("batch", "quantity", "last_seq")).alias("u"))
    return stock.join(latest, list(STOCK_KEY), "left").select(
        *STOCK_KEY, F.coalesce(F.col("u.quantity"), F.col("quantity")).alias("quantity"),
        F.col("u.last_seq").alias("last_seq"))


def _stock_upserts(stock: DataFrame, out: str):
    """A foreachBatch function that puts the rows a micro-batch touches into the stored stock table."""
    log = batch_writer(out, {"updates": _touched_rows})
    table = OwnTable(table_path(out, "stock"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        spark = batch.sparkSession
        if not folder_exists(spark, table.path):  # the first batch, or a run stopped while it switched tables
            table.replace(stock_after_updates(spark, stock, out))
            return
        touched = spark.read.parquet(f"{out}/updates/batch={batch_id}")
        if not touched.isEmpty():
            stored = spark.read.parquet(table.path)
            table.replace(stored.join(touched, list(STOCK_KEY), "left_anti").unionByName(touched))

    return write


def live_stock_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                      landing: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the stock table ``<out>/stock.parquet`` current as decisions settle.

    After every micro-batch the rows of the pairs it touched are put into the table, all others stay.  They are
    also kept per batch in ``<out>/updates``.  A repeated batch sets the same quantities again.
    """
    run = StreamRun(spark, "live_stock_stream", out, checkpoint)
    stock = Tables(spark, root).stock
    query = (settled_stream(spark, root, landing, files_per_batch).writeStream.foreachBatch(_stock_upserts(stock, run.out))
             .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    path = table_path(run.out, "stock")
    return spark.read.parquet(path) if folder_exists(spark, path) else stock_after_updates(spark, stock, run.out)
