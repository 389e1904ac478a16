"""Distinct customers of any period, from one stored summary per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.session import folder_exists, work_dir, written
from hopcart.sources.messages import decode_orders, spread
from hopcart.sources.tables import Tables

# A sketch keeps up to 2 ** SIZE customers: exact below that number, about 0.8% off above it.
SIZE = 14
_SUMMARIES = "id_store string, customers binary, day date"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    if not folder_exists(spark, path):
        return spark.createDataFrame([], _SUMMARIES)
    return spark.read.schema(_SUMMARIES).parquet(path)


def add_messages(order_message: DataFrame, path: str) -> None:
    """Put order messages into the summaries at ``path``.

    Only days that have messages are written.  A customer counts once per sketch, so repeated messages,
    and the same messages added twice, change nothing.
    """
    spark = order_message.sparkSession
    orders = decode_orders(spread(order_message.select("body"))).where("corrupt is null")
    new = written(orders.groupBy("id_store", F.to_date("date").alias("day")).agg(
        F.theta_sketch_agg("id_user", SIZE).alias("customers")), "new-customers")
    stored = stored_summaries(spark, path).join(F.broadcast(new.select("day").distinct()), "day", "left_semi")
    merged = new.unionByName(stored).groupBy("id_store", "day").agg(F.theta_union_agg("customers", SIZE).alias("customers"))
    (written(merged, "merged-customers").repartition("day").write.mode("overwrite").partitionBy("day")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def customers_in_periods(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per store, day with messages and length: the estimated customers of the last ``days`` days."""
    numbered = summaries.withColumn("number", F.unix_date("day"))
    store = Window.partitionBy("id_store").orderBy("number")
    periods = [F.struct(F.lit(days).alias("days"), F.theta_sketch_estimate(
        F.theta_union_agg("customers", SIZE).over(store.rangeBetween(1 - days, 0))).cast("double").alias("customers_estimate"))
        for days in lengths]
    return numbered.select("id_store", "day", F.array(*periods).alias("periods")).select("id_store", "day", F.inline("periods"))


def distinct_customers_any_period(spark: SparkSession, root: str, out: str | None = None,
                                  lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct customers of each store over the periods that end on its order days.

    Adds the messages to the summaries in the folder ``out`` and answers from these alone.
    """
    path = f"{out or work_dir(spark, 'customers')}/daily-customers"
    add_messages(Tables(spark, root).order_message, path)
    return customers_in_periods(stored_summaries(spark, path), lengths)
