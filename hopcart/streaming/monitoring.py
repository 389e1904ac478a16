"""Live monitoring streams over the order queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.functions.clock import wall_micros, window_start
from hopcart.session import folder_exists
from hopcart.sources.messages import decode_orders
from hopcart.streaming.common import StreamRun, batch_writer, read_part, read_queue

WINDOW_MINUTES = 10
LATE_AFTER = dt.timedelta(hours=2)


def _count(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["seq"]).groupBy("id_store", "window_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("orders"), F.sum("quantity").alias("units"))


def _closed_windows(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Counts of the windows that close with this batch: the latest arrival is past their end
    by the allowed lateness, and no earlier batch emitted them."""
    rows = spark.read.parquet(f"{out}/counted").where(F.col("batch") <= batch_id)
    clock = rows.agg(F.max("received_at").alias("now"),
                     F.max(F.when(F.col("batch") < batch_id, F.col("received_at"))).alias("before")).first()
    if clock["now"] is None:
        return _count(rows)
    open_for = dt.timedelta(minutes=WINDOW_MINUTES) + LATE_AFTER
    closed = rows.where(F.col("window_start") < F.lit(clock["now"] - open_for))
    if clock["before"] is not None:
        # windows closed before can only be new if this batch brought their first message
        late = closed.where(F.col("batch") == batch_id).select("id_store", "window_start").distinct()
        since = F.col("window_start") >= F.lit(clock["before"] - open_for)
        closed = closed.where(since).unionByName(closed.where(~since).join(late, ["id_store", "window_start"], "left_semi"))
    if folder_exists(spark, f"{out}/windows"):
        emitted = spark.read.parquet(f"{out}/windows").where(F.col("batch") < batch_id)
        closed = closed.join(emitted, ["id_store", "window_start"], "left_anti")
    return _count(closed)


def windowed_store_orders_stream(spark: SparkSession, root: str, out: str | None = None,
                                 checkpoint: str | None = None, landing: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Live order counts per store in ten-minute windows of order time.

    A valid message counts when it was received at most two hours after its order date;
    later ones are dropped as late.  Whether it counts, and in which window, follows from the
    message alone, so each micro-batch writes its counted messages, in a few narrow columns,
    and the counts returned are taken from these: they are the same however the queue is split
    into batches and in whatever order its files arrive.  ``<out>/windows`` gets each window
    once, when arrivals are past its end by those two hours.
    """
    run = StreamRun(spark, "windowed_store_orders_stream", out, checkpoint)
    messages = decode_orders(read_queue(spark, "order_message", root, landing, files_per_batch))
    lateness = wall_micros("received_at") - wall_micros("date")
    counted = messages.where(F.col("corrupt").isNull() & (lateness <= int(LATE_AFTER.total_seconds() * 1e6))).select(
        "seq", "id_store", window_start("date", WINDOW_MINUTES).alias("window_start"), "id", "quantity", "received_at")
    write_counted = batch_writer(run.out, {"counted": lambda b: b})

    def write(batch: DataFrame, batch_id: int) -> None:
        write_counted(batch, batch_id)
        _closed_windows(spark, run.out, batch_id).withColumn("final", F.lit(True)).write.mode("overwrite").parquet(
            f"{run.out}/windows/batch={batch_id}")

    query = (counted.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _count(read_part(spark, run.out, "counted", counted))
