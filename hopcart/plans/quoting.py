"""Quoting jobs: price every valid order message delivered to its customer.

The hop table is computed once per run (one breadth-first search from all store
neighborhoods at once) and joined to the orders on (customer neighborhood,
store neighborhood); pricing itself is plain column arithmetic inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.functions.pricing import base_price, delivery_fee, hops_or_infinity, quote_price
from hopcart.operators.graph import LANDMARK_HOPS_SQL, hop_table
from hopcart.operators.resolve import lookup_orders
from hopcart.schemas import PENDING
from hopcart.session import written
from hopcart.sources.messages import DECODED_MESSAGES_SQL, decoded_messages, encode_orders, valid_messages
from hopcart.sources.tables import Tables

QUOTE_COLUMNS = ("seq", "id", "id_user", "id_store", "id_product", "quantity", "hops", "price", "state")


def resolved_messages(t: Tables, messages: DataFrame | None = None) -> DataFrame:
    """Valid messages (one per seq) with their lookups and the first failing one as ``reason``."""
    msgs = valid_messages(t.order_message) if messages is None else messages
    return lookup_orders(msgs, t.users, t.store, t.product, t.neighborhood)


def attach_hops(resolved: DataFrame, hops: DataFrame) -> DataFrame:
    """Adds ``hops`` (double; +Infinity without a path) by a left join on both neighborhoods."""
    h = hops.select(F.col("id").alias("__hu"), F.col("landmark").alias("__hs"), F.col("hops").alias("__h"))
    out = resolved.join(h, (resolved["user_neighborhood"] == h["__hu"]) &
                        (resolved["store_neighborhood"] == h["__hs"]), "left")
    return out.withColumn("hops", hops_or_infinity("__h")).drop("__hu", "__hs", "__h")


def priced(resolvable: DataFrame) -> DataFrame:
    """Sets price (goods plus delivery) and state 'Pendente' on orders that carry hops."""
    return resolvable.withColumn(
        "price", quote_price("unit_price", "quantity", "weight", "weight_fee", "hops")
    ).withColumn("state", F.lit(PENDING))


def quotes(t: Tables, hops: DataFrame | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Quote rows of every valid message that resolves, with the lookup columns kept."""
    hops = hop_table(t.neighborhood, t.neighbors, t.store) if hops is None else hops
    ok = resolved_messages(t, messages).where(F.col("reason").isNull())
    return priced(attach_hops(ok, hops))


def quote_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price every valid order message: goods price plus a delivery fee proportional to
    the hop count between the customer's and the store's neighborhoods.

    With ``out``, also writes ``quotes``, ``quarantine`` (corrupt bodies with their seq
    and raw text) and ``unresolved`` (orders that fail a lookup, with the reason) there,
    replacing earlier output.
    """
    t = Tables(spark, root)
    if out is None:
        return quotes(t).select(*QUOTE_COLUMNS)
    decoded = written(decoded_messages(t.order_message), "decoded-messages")  # three outputs read it
    decoded.where(F.col("corrupt").isNotNull()).select("seq", "received_at", "corrupt") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = decoded.where(F.col("corrupt").isNull()).drop("corrupt")
    resolved = written(resolved_messages(t, valid), "resolved-messages")
    resolved.where(F.col("reason").isNotNull()).select(*UNRESOLVED_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/unresolved")
    hops = hop_table(t.neighborhood, t.neighbors, t.store)
    priced(attach_hops(resolved.where(F.col("reason").isNull()), hops)).select(*QUOTE_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/quotes")
    return spark.read.parquet(f"{out}/quotes")


def order_hops(spark: SparkSession, root: str) -> DataFrame:
    """Hop count between customer and store neighborhoods for each resolvable order."""
    q = quotes(Tables(spark, root))
    return q.select("seq", "id", "id_user", "id_store", "id_product", "quantity", "user_neighborhood",
                    "store_neighborhood", "hops", (F.col("hops") < F.lit(float("inf"))).alias("reachable"))


def price_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each quote split into the goods price and the delivery fee."""
    q = quotes(Tables(spark, root))
    return q.select("seq", "id", "hops", base_price("unit_price", "quantity").alias("base_price"),
                    delivery_fee("weight", "quantity", "weight_fee", "hops").alias("delivery_fee"),
                    F.col("price").alias("total"))


ENRICH_COLUMNS = ("seq", "id", "id_user", "id_store", "id_product", "quantity", "user_neighborhood",
                  "store_neighborhood", "unit_price", "weight", "weight_fee")


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders with their customer's and store's neighborhoods, the unit price and
    weight and the store's fee rate; orders failing a lookup are left out
    (neighborhoods are not checked here)."""
    t = Tables(spark, root)
    looked = lookup_orders(valid_messages(t.order_message), t.users, t.store, t.product)
    return looked.where(F.col("reason").isNull()).select(*ENRICH_COLUMNS)


UNRESOLVED_COLUMNS = ("seq", "id", "id_user", "id_store", "id_product", "quantity", "reason")


def unresolved_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders that cannot be quoted, with the first lookup that fails."""
    return resolved_messages(Tables(spark, root)).where(F.col("reason").isNotNull()).select(*UNRESOLVED_COLUMNS)


def encode_quoted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Quoted orders written back as JSON messages with the eight order fields."""
    q = quotes(Tables(spark, root))
    return encode_orders(q).select("seq", "message")


# DuckDB statement of quoting, as WITH-clause entries that follow the decoding
# and hop-search entries: ``resolved`` (valid messages with lookups and the first
# failing one as ``reason``) and ``quotes`` (resolvable ones, priced).
QUOTES_SQL = r"""
ud AS (SELECT id, count(*) AS k, min(neighborhood_id) AS nb
       FROM (SELECT DISTINCT id, neighborhood_id FROM users) GROUP BY id),
pd AS (SELECT id, count(*) AS k, min(price) AS price, min(weight) AS weight
       FROM (SELECT DISTINCT id, price, weight FROM product) GROUP BY id),
resolved AS (
  SELECT v.*, ud.nb AS user_neighborhood, s.neighborhood_id AS store_neighborhood,
         pd.price AS unit_price, pd.weight AS weight, s.weight_fee AS weight_fee,
         CASE WHEN pd.k IS DISTINCT FROM 1 THEN 'product'
              WHEN ud.k IS DISTINCT FROM 1 THEN 'user'
              WHEN s.id IS NULL THEN 'store'
              WHEN vu.id IS NULL OR vs.id IS NULL THEN 'neighborhood' END AS reason
  FROM valid v
  LEFT JOIN pd ON pd.id = v.id_product
  LEFT JOIN ud ON ud.id = v.id_user
  LEFT JOIN store s ON s.id = v.id_store
  LEFT JOIN vid vu ON vu.id = ud.nb
  LEFT JOIN vid vs ON vs.id = s.neighborhood_id),
quotes AS (
  SELECT q.*, q.unit_price * q.quantity + ((q.weight * q.quantity) * q.weight_fee) * q.hops AS price_quoted
  FROM (SELECT r.*, coalesce(CAST(h.hops AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS hops
        FROM resolved r LEFT JOIN hops h ON h.id = r.user_neighborhood AND h.landmark = r.store_neighborhood
        WHERE r.reason IS NULL) q)
"""


def quoting_sql(select: str) -> str:
    """A full DuckDB statement: decoding, hop search and quoting entries, then ``select``."""
    return "WITH RECURSIVE " + DECODED_MESSAGES_SQL + "," + LANDMARK_HOPS_SQL + "," + QUOTES_SQL + select


QUOTE_ORDERS_SQL = quoting_sql("""
SELECT seq, id, id_user, id_store, id_product, quantity, hops, price_quoted AS price, 'Pendente' AS state FROM quotes
""")

ORDER_HOPS_SQL = quoting_sql("""
SELECT seq, id, id_user, id_store, id_product, quantity, user_neighborhood, store_neighborhood, hops,
       hops < CAST('Infinity' AS DOUBLE) AS reachable FROM quotes
""")

PRICE_BREAKDOWN_SQL = quoting_sql("""
SELECT seq, id, hops, unit_price * quantity AS base_price, ((weight * quantity) * weight_fee) * hops AS delivery_fee,
       price_quoted AS total FROM quotes
""")

UNRESOLVED_ORDERS_SQL = quoting_sql("""
SELECT seq, id, id_user, id_store, id_product, quantity, reason FROM resolved WHERE reason IS NOT NULL
""")
