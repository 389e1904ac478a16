"""How quoted prices move as delivery fees and links between neighborhoods change."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.functions.pricing import hops_or_infinity, is_finite
from hopcart.operators.graph import known_links, landmark_hops, store_landmarks, vertex_ids
from hopcart.operators.resolve import lookup_orders
from hopcart.session import written
from hopcart.sources.messages import first_deliveries
from hopcart.sources.tables import Tables

OPENING = dt.date(1000, 1, 1)  # stands for the time before any change


def _periods(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The last entry per key and first day, with ``until``, the first day of the key's next one."""
    last = changes.groupBy(*keys, "valid_from").agg(F.max_by(F.struct(value), "seq")[value].alias(value))
    return last.withColumn("until", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))


def _covers(day) -> F.Column:
    return (F.col("valid_from") <= day) & (F.col("until").isNull() | (day < F.col("until")))


def links_on(days: list[dt.date], neighborhood: DataFrame, neighbors: DataFrame, changes: DataFrame) -> DataFrame:
    """(day, src, dst): the links that can be used on each of some days, both ways.

    A pair of neighborhoods follows its last change up to that day, whichever way round it was
    entered, and the stored links before any change.
    """
    ids = vertex_ids(neighborhood)
    ends = {"src": F.least("neighborhood1_id", "neighborhood2_id"), "dst": F.greatest("neighborhood1_id", "neighborhood2_id")}
    changed = (changes.withColumns(ends).where("src <> dst").join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
               .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    each_day = F.explode(F.array(*[F.lit(d) for d in days])).alias("day")
    states = _periods(changed, ["src", "dst"], "is_open").select("*", each_day).where(_covers(F.col("day")))
    states = written(states.select("day", "src", "dst", "is_open"), "link-states")
    stored = known_links(neighborhood, neighbors).where("src < dst").select(each_day, "src", "dst")
    usable = stored.join(states, ["day", "src", "dst"], "left_anti").unionByName(
        states.where("is_open").drop("is_open"))
    return usable.unionByName(usable.select("day", F.col("dst").alias("src"), F.col("src").alias("dst")))


def hops_on(days: list[dt.date], neighborhood: DataFrame, neighbors: DataFrame, store: DataFrame,
            changes: DataFrame) -> DataFrame:
    """(day, id, landmark, hops): the fewest links to each store neighborhood on each of some days."""
    links = written(links_on(days, neighborhood, neighbors, changes), "dated-links")
    landmarks = written(store_landmarks(store, neighborhood), "store-neighborhoods")
    return reduce(DataFrame.unionByName, [
        landmark_hops(links.where(F.col("day") == F.lit(day)), landmarks).select(F.lit(day).alias("day"), "id", "landmark", "hops")
        for day in days])


def quote_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per product, store and order day, the mean quoted unit price beside what it would be without any change.

    Fees and links count as they stood on the day of the order.  Orders that have no finite unit price,
    with or without the changes, are counted in ``unpriced`` and enter no mean.
    """
    t = Tables(spark, root)
    orders = lookup_orders(first_deliveries(t.order_message), t.users, t.store, t.product, t.neighborhood)
    orders = written(orders.where("reason is null").select(
        "id_product", "id_store", F.to_date("date").alias("day"), "user_neighborhood", "store_neighborhood", "unit_price",
        "weight", "weight_fee"), "dated-orders")

    # both lists are as long as the calendar at most
    order_days = sorted(r["day"] for r in orders.select("day").distinct().collect())
    change_days = sorted(r["valid_from"] for r in t.link_change.select("valid_from").distinct().collect())
    graph_day = {d: change_days[i - 1] if (i := bisect_right(change_days, d)) else OPENING for d in order_days}
    hops = written(hops_on(sorted({OPENING, *graph_day.values()}), t.neighborhood, t.neighbors, t.store, t.link_change),
                   "dated-hops")
    graph_days = spark.createDataFrame(list(graph_day.items()), "day date, graph_day date")

    store_days = orders.select("id_store", "day").distinct()
    fees = store_days.join(_periods(t.fee_change, ["id_store"], "weight_fee"), "id_store").where(_covers(F.col("day")))
    fees = written(fees.select("id_store", "day", F.struct("weight_fee").alias("changed")), "dated-fees")

    def located(day: str, name: str) -> DataFrame:
        return hops.select(F.col("day").alias(day), F.col("id").alias("user_neighborhood"),
                           F.col("landmark").alias("store_neighborhood"), F.col("hops").alias(name))

    ends = ["user_neighborhood", "store_neighborhood"]
    opening = located("day", "opening_hops").where(F.col("day") == F.lit(OPENING)).drop("day")
    dated = (orders.join(F.broadcast(graph_days), "day").join(fees, ["id_store", "day"], "left")
             .join(located("graph_day", "hops"), ["graph_day", *ends], "left").join(opening, ends, "left"))
    fee = F.when(F.col("changed").isNull(), F.col("weight_fee")).otherwise(F.col("changed.weight_fee"))
    dated = dated.select(
        "id_product", "id_store", "day",
        (F.col("unit_price") + F.col("weight") * fee * hops_or_infinity("hops")).alias("now"),
        (F.col("unit_price") + F.col("weight") * F.col("weight_fee") * hops_or_infinity("opening_hops")).alias("before"))
    both = is_finite("now") & is_finite("before")
    pair = Window.partitionBy("id_product", "id_store").orderBy("day")
    return dated.groupBy("id_product", "id_store", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~both).alias("unpriced"), F.avg(F.when(both, F.col("now"))).alias("unit_price"),
        F.avg(F.when(both, F.col("before"))).alias("opening_unit_price"),
    ).withColumn("previous_unit_price", F.lag("unit_price").over(pair))
