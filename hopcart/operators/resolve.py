"""Lookups of orders against users, stores, products and neighborhoods.

Ids match exactly: case and white space count, and an id is never trimmed or
cast.  Users and products may be stored more than once; an id resolves only
when its rows agree on what quoting reads (the neighborhood of a user, the
price and weight of a product).  Exact copies count once.

Every lookup is an equi-join on a deduplicated dimension, so each order row
meets at most one dimension row and no join can multiply orders.  Spark picks
broadcast or shuffle joins from the dimension sizes (adaptive execution
re-plans at run time); nothing is forced.  The deduplicated users and products are
written once and read back: a join directly above an aggregation can't be split, and the
best seller's orders would then meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcart.session import written

# Order in which failed lookups are reported.
REASONS = ("product", "user", "store", "neighborhood")


def users_by_id(users: DataFrame) -> DataFrame:
    """One row per users id: its neighborhood and whether its rows agree on it."""
    return users.groupBy("id").agg(
        (F.count_distinct(F.struct("neighborhood_id")) == 1).alias("user_agrees"),
        F.min("neighborhood_id").alias("user_neighborhood"),
    )


def products_by_id(product: DataFrame) -> DataFrame:
    """One row per product id: unit price, weight and whether its rows agree on both."""
    return product.groupBy("id").agg(
        (F.count_distinct(F.struct("price", "weight")) == 1).alias("product_agrees"),
        F.min(F.struct("price", "weight")).alias("pw"),
    ).select("id", "product_agrees", F.col("pw.price").alias("unit_price"), F.col("pw.weight").alias("weight"))


def stores_by_id(store: DataFrame) -> DataFrame:
    return store.select("id", F.col("neighborhood_id").alias("store_neighborhood"), "weight_fee")


def lookup_orders(orders: DataFrame, users: DataFrame, store: DataFrame, product: DataFrame,
                  neighborhood: DataFrame | None = None) -> DataFrame:
    """Orders with every lookup attached and ``reason``: the first failing lookup among
    product, user, store and (when ``neighborhood`` is given) neighborhood, else null.

    Added columns: user_neighborhood, store_neighborhood, unit_price, weight,
    weight_fee and reason.
    """
    return lookup_by_id(orders, written(users_by_id(users), "users-by-id"), store,
                        written(products_by_id(product), "products-by-id"), neighborhood)


def lookup_by_id(orders: DataFrame, users: DataFrame, store: DataFrame, products: DataFrame,
                 neighborhood: DataFrame | None = None) -> DataFrame:
    """``lookup_orders`` with stored results of ``users_by_id`` and ``products_by_id``, for jobs that look up many times."""
    u, p = users.withColumnRenamed("id", "__uid"), products.withColumnRenamed("id", "__pid")
    s = stores_by_id(store).withColumn("__store_found", F.lit(True)).withColumnRenamed("id", "__sid")
    out = (orders
           .join(p, orders["id_product"] == p["__pid"], "left")
           .join(u, orders["id_user"] == u["__uid"], "left")
           .join(s, orders["id_store"] == s["__sid"], "left"))
    reason = (F.when(~F.coalesce(F.col("product_agrees"), F.lit(False)), F.lit("product"))
              .when(~F.coalesce(F.col("user_agrees"), F.lit(False)), F.lit("user"))
              .when(F.col("__store_found").isNull(), F.lit("store")))
    if neighborhood is not None:
        ids = neighborhood.select("id").where(F.col("id").isNotNull()).distinct()
        un = ids.select(F.col("id").alias("__un"))
        sn = ids.select(F.col("id").alias("__sn"))
        out = (out.join(un, out["user_neighborhood"] == un["__un"], "left")
               .join(sn, out["store_neighborhood"] == sn["__sn"], "left"))
        reason = reason.when(F.col("__un").isNull() | F.col("__sn").isNull(), F.lit("neighborhood"))
    out = out.withColumn("reason", reason)
    return out.drop(*[c for c in out.columns if c.startswith("__")], "user_agrees", "product_agrees")
