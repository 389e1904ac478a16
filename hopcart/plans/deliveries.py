"""Deliveries: which links they cross, orders another store can take over, and quotes no stock was left for."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.functions.pricing import hops_or_infinity
from hopcart.operators.graph import hop_table, known_links, link_load
from hopcart.operators.resolve import lookup_orders, stores_by_id
from hopcart.operators.settlement import SETTLED_SQL, stock_movements, wall_clock_seconds
from hopcart.plans.quoting import attach_hops, priced, quoting_sql, resolved_messages
from hopcart.plans.settling import merge_stock, separate_folder, settled_decisions
from hopcart.schemas import APPROVED, FULFILLED, INSUFFICIENT, NO_STOCK_ROW, STOCK_KEY
from hopcart.session import written
from hopcart.sources.messages import first_deliveries
from hopcart.sources.tables import Tables


def _orders(t: Tables) -> DataFrame:
    """Every valid order with its lookups, decoded once."""
    orders = lookup_orders(first_deliveries(t.order_message), t.users, t.store, t.product, t.neighborhood)
    return written(orders.select("id", *STOCK_KEY, "quantity", "user_neighborhood", "store_neighborhood", "unit_price",
                                 "weight", "weight_fee", "reason"), "looked-up-orders")


def delivery_link_load(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and kilograms that cross each neighborhood link, for placing couriers.

    A fulfilled order travels from its store's to its customer's neighborhood over the fewest links.
    Where several such routes exist it is split equally among them.
    """
    t = Tables(spark, root)
    orders = _orders(t)
    delivered = settled_decisions(t, orders).where((F.col("outcome") == FULFILLED) & (F.col("quantity") >= 1))
    routed = orders.where("reason is null").select(
        F.col("id").alias("order_id"), F.col("user_neighborhood").alias("id"), F.col("store_neighborhood").alias("landmark"),
        (F.coalesce("weight", F.lit(0.0)) * F.col("quantity")).alias("kilograms"))
    trips = written(delivered.select("order_id").join(routed, "order_id").groupBy("id", "landmark").agg(
        F.count(F.lit(1)).cast("double").alias("deliveries"), F.sum("kilograms").alias("kilograms")), "trips")
    load = link_load(written(known_links(t.neighborhood, t.neighbors), "links"), trips, ["deliveries", "kilograms"])
    return load.select(F.col("src").alias("neighborhood_a"), F.col("dst").alias("neighborhood_b"), "deliveries", "kilograms")


def _serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each order to the cheapest other store that still has the goods.

    A product comes with its stores first, then the hops to them from each neighborhood, then its orders in order.
    """
    stores, left, fee, most, hops = {}, None, None, 0, {}
    for batch in batches:
        taken, shelves, reach = [], batch.column("shelf"), batch.column("hops")
        for i, (seq, own, units, home, unit_price, weight) in enumerate(zip(
                *(batch.column(c).to_pylist() for c in ("seq", "id_store", "quantity", "user_neighborhood", "unit_price", "weight")),
                strict=True)):
            if shelves[i].is_valid:
                names, left, fee = (np.array(c) for c in shelves[i].values.flatten())
                stores, most, hops = {name: k for k, name in enumerate(names)}, left.max(), {}
            elif seq is None:
                hops[home] = np.array(reach[i].values)
            elif units <= most:
                price = unit_price * units + ((weight * units) * fee) * hops[home]
                fits = np.isfinite(price) & (left >= units)
                if own in stores:
                    fits[stores[own]] = False
                if fits.any():
                    best = np.where(fits, price, np.inf).argmin()  # the first of equal prices, so the smallest id
                    left[best] -= units
                    most = left.max()
                    taken.append({"seq": seq, "new_store": names[best], "new_price": price[best]})
        if taken:
            yield pa.RecordBatch.from_pylist(taken)


def reroute(orders: DataFrame, stock: DataFrame, store: DataFrame, hops: DataFrame) -> DataFrame:
    """(seq, new_store, new_price) of orders that another store can deliver, first come, first served.

    ``orders`` has seq, decided_at, id_product, id_store, quantity (1 or more), user_neighborhood, unit_price and
    weight.  Each goes to the store with the lowest price whose remaining ``stock`` covers all of it.

    Orders are served one by one, product by product, as they compete for the same stock.  They stream through their
    task, which gets a product's stores once and the hops to them once per neighborhood, not with every order.
    It holds no more than that for one product, and prices only orders that some store may still fill.
    """
    orders = orders.where("unit_price is not null and weight is not null").select(
        "seq", "decided_at", *STOCK_KEY, "quantity", "user_neighborhood", "unit_price", "weight")
    homes = written(orders.select("id_product", "user_neighborhood").distinct(), "ordering-neighborhoods")
    shelves = stock.where("quantity >= 1").select(*STOCK_KEY, F.col("quantity").alias("stock")).join(
        homes.select("id_product").distinct(), "id_product", "left_semi")
    shelves = written(shelves.join(stores_by_id(store).where("weight_fee is not null").withColumnRenamed("id", "id_store"),
                                   "id_store"), "filled-shelves")
    located = hops.select(F.col("id").alias("user_neighborhood"), F.col("landmark").alias("store_neighborhood"), "hops")
    reach = (homes.join(shelves, "id_product").join(located, ["user_neighborhood", "store_neighborhood"], "left")
             .groupBy("id_product", "user_neighborhood")
             .agg(F.sort_array(F.collect_list(F.struct("id_store", hops_or_infinity("hops").cast("float").alias("hops")))).alias("to"))
             .select("id_product", "user_neighborhood", F.col("to.hops").alias("hops"), F.lit(1).alias("turn")))
    shelf = shelves.groupBy("id_product").agg(
        F.sort_array(F.collect_list(F.struct("id_store", "stock", "weight_fee"))).alias("shelf")).withColumn("turn", F.lit(0))
    stocked = orders.join(shelf.select("id_product"), "id_product", "left_semi").withColumn("turn", F.lit(2))
    served = (stocked.unionByName(reach, allowMissingColumns=True).unionByName(shelf, allowMissingColumns=True)
              .repartition("id_product").sortWithinPartitions("id_product", "turn", "decided_at", "seq"))
    return served.mapInArrow(_serve, "seq bigint, new_store string, new_price double")


def reroute_unfilled_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approved orders that their store could not deliver, with the cheapest other store that still can.

    Orders are served in the order of their first approval, from the stock that settlement left over.
    With ``out``, the stock table there gets what is left after rerouting; it must be another folder
    than the one that holds the opening stock, so that a repeated run writes the same quantities.
    """
    separate_folder(root, out)
    t = Tables(spark, root)
    orders = _orders(t)
    settled = written(settled_decisions(t, orders).where(F.col("outcome").isin(FULFILLED, INSUFFICIENT, NO_STOCK_ROW)),
                      "settled")
    first = settled.groupBy("order_id").agg(
        F.max(F.col("outcome") == FULFILLED).alias("filled"), F.min(F.struct("decided_at", "seq")).alias("first"))
    unfilled = first.where(~F.col("filled")).select("order_id", "first.decided_at", "first.seq").join(
        orders.where("reason is null and quantity >= 1").withColumnRenamed("id", "order_id"), "order_id")
    hops = written(hop_table(t.neighborhood, t.neighbors, t.store), "hops")
    unfilled = written(priced(attach_hops(unfilled, hops)), "unfilled-orders")
    closing = stock_movements(settled, t.stock).select(*STOCK_KEY, "quantity")
    closing = written(closing, "closing-stock")
    moved = written(reroute(unfilled, closing, t.store, hops), "rerouted-orders")
    result = unfilled.join(moved, "seq", "left").select(
        "seq", "order_id", "id_product", "quantity", F.col("id_store").alias("old_store"), F.col("price").alias("old_price"),
        "new_store", "new_price")
    if out is not None:
        taken = result.where("new_store is not null").groupBy("id_product", F.col("new_store").alias("id_store")).agg(
            F.sum("quantity").alias("taken"))
        left = closing.join(taken, list(STOCK_KEY), "left").select(
            *STOCK_KEY, (F.col("quantity") - F.coalesce("taken", F.lit(0))).alias("quantity"))
        merge_stock(written(left, "stock-after-rerouting"), t.stock, out)
    return result


def stock_at(moments: DataFrame, attempts: DataFrame) -> DataFrame:
    """``moments`` (id_product, id_store, at, ...) with ``left``, the stock after the pair's last attempt before ``at``.

    ``left`` is null without an earlier attempt.  Both inputs are cut into hours, and each hour starts
    with what the hours before it left, so a busy pair is worked out in many tasks.
    """
    pair, hour = Window.partitionBy(*STOCK_KEY).orderBy("hour"), F.floor(wall_clock_seconds("at") / 3600)
    attempts = attempts.select(*STOCK_KEY, F.col("decided_at").alias("at"), F.struct("decided_at", "seq", "remaining").alias("last"))
    both = moments.select(*STOCK_KEY, "at", F.struct(*moments.columns).alias("moment")).unionByName(
        attempts, allowMissingColumns=True).withColumn("hour", hour)
    both = written(both, "stock-and-moments")
    hours = both.groupBy(*STOCK_KEY, "hour").agg(F.max("last").alias("last")).select(
        *STOCK_KEY, "hour", F.max("last").over(pair.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    # an attempt at the very moment doesn't count, so moments come first
    so_far = Window.partitionBy(*STOCK_KEY, "hour").orderBy("at", F.col("last").isNotNull(), "last").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("within", F.max("last").over(so_far)).where("moment is not null")
    return found.join(hours, [*STOCK_KEY, "hour"]).select("moment.*", F.coalesce("within", "before")["remaining"].alias("left"))


def quotes_beyond_stock(spark: SparkSession, root: str) -> DataFrame:
    """Quotes for more than the store had left when the message arrived, and whether the customer approved one."""
    t = Tables(spark, root)
    quoted = resolved_messages(t).where("reason is null").select("seq", "id", *STOCK_KEY, "quantity", "received_at")
    attempts = written(settled_decisions(t).where(F.col("outcome").isin(FULFILLED, INSUFFICIENT)).select(
        "seq", *STOCK_KEY, "decided_at", "remaining"), "attempts")
    # most quotes ask for no more than the pair's lowest stock ever, and their moment doesn't matter
    lowest = attempts.groupBy(*STOCK_KEY).agg(F.min("remaining").alias("lowest"))
    shelves = t.stock.select(*STOCK_KEY, F.col("quantity").alias("opening")).join(lowest, list(STOCK_KEY), "left")
    doubtful = written(quoted.join(shelves, list(STOCK_KEY)).where(F.col("quantity") > F.least("opening", "lowest")).select(
        *quoted.columns, "opening", F.col("received_at").alias("at")), "doubtful-quotes")
    attempts = attempts.join(doubtful.select(*STOCK_KEY).distinct(), list(STOCK_KEY), "left_semi")
    on_hand = stock_at(doubtful, attempts).withColumn("on_hand", F.coalesce("left", "opening"))
    approved = t.decision.where(F.col("state") == APPROVED).select(F.col("order_id").alias("id"), F.lit(True).alias("approved")).distinct()
    return on_hand.where("quantity > on_hand").join(approved, "id", "left").select(
        "seq", "id", *STOCK_KEY, "quantity", "received_at", "on_hand", F.coalesce("approved", F.lit(False)).alias("approved"))


QUOTES_BEYOND_STOCK_SQL = quoting_sql("") + "," + SETTLED_SQL + """,
before AS (
  SELECT r.seq, arg_max(a.remaining, {'at': a.decided_at, 'seq': a.seq}) AS remaining
  FROM resolved r JOIN settled a ON a.id_product = r.id_product AND a.id_store = r.id_store
  WHERE a.remaining IS NOT NULL AND a.decided_at < r.received_at GROUP BY r.seq)
SELECT r.seq, r.id, r.id_product, r.id_store, r.quantity, r.received_at, coalesce(b.remaining, s.quantity) AS on_hand,
       EXISTS (SELECT 1 FROM decision d WHERE d.order_id = r.id AND d.state = 'Aprovado') AS approved
FROM resolved r JOIN stock s ON s.id_product = r.id_product AND s.id_store = r.id_store LEFT JOIN before b ON b.seq = r.seq
WHERE r.reason IS NULL AND r.quantity > coalesce(b.remaining, s.quantity)
"""
