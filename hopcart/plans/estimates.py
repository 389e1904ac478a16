"""Cheap estimates and samples over the whole message history.

These run as single aggregations with map-side partial aggregation (sketches
or exact counts whose per-key state is small), so a hot store or product does
not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.functions.pricing import is_finite
from hopcart.plans.quoting import quotes
from hopcart.sources.messages import valid_messages
from hopcart.sources.tables import Tables

# Stores whose sketch estimate is below this are counted exactly instead; a
# HyperLogLog++ sketch at 1% relative error is far inside 5% above it.
EXACT_BELOW = 1000


def approx_distinct_customers_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store: messages (exact) and an estimate of distinct customers.

    A HyperLogLog++ sketch (1% relative standard error) estimates every store in one
    aggregation; stores whose estimate is small are recounted exactly, which costs
    little because they have few customers.
    """
    msgs = valid_messages(Tables(spark, root).order_message).select("id_store", "id_user")
    sketch = msgs.groupBy("id_store").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("id_user", rsd=0.01).alias("sketch"))
    small = sketch.where(F.col("sketch") < EXACT_BELOW).select("id_store")
    exact = (msgs.join(small, "id_store", "left_semi").where(F.col("id_user").isNotNull()).distinct()
             .groupBy("id_store").agg(F.count(F.lit(1)).alias("exact")))
    return sketch.join(exact, "id_store", "left").select(
        "id_store", "messages",
        F.coalesce(F.col("exact"), F.col("sketch")).cast("double").alias("customers_estimate"))


def approx_price_quantiles_by_store(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite quoted prices per store
    (rank error at most n / accuracy)."""
    q = quotes(Tables(spark, root)).where(is_finite("price"))
    agg = q.groupBy("id_store").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("id_store", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                      F.col("p")[2].alias("p99"))


def approx_top_products(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Products named by at least ``support`` of all valid messages, with their counts.

    Per-product counting is an aggregation whose state is one number per product,
    combined map-side, so it is exact at the price of a sketch; the reported counts are
    exact counts.
    """
    msgs = valid_messages(Tables(spark, root).order_message)
    counts = msgs.groupBy("id_product").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = msgs.count()
    return counts.where(F.col("count_estimate") >= F.lit(support * total)).select(
        "id_product", "count_estimate", (F.col("count_estimate") / F.lit(float(total))).alias("share"))


def store_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each store's quotes for price audit.

    Each quote is kept when a hash of (seq, seed), read as a number in [0, 1), falls
    below ``fraction``: every quote is drawn independently, and the same seed gives the
    same rows however the data is partitioned.
    """
    q = quotes(Tables(spark, root))
    u = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return q.where(u < F.lit(fraction)).select("seq", "id", "id_store", "price")


def _approx_top_products_sql() -> str:
    from hopcart.sources.messages import DECODED_MESSAGES_SQL

    return "WITH " + DECODED_MESSAGES_SQL + """
SELECT id_product, count(*) AS count_estimate, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY id_product HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)
"""


APPROX_TOP_PRODUCTS_SQL = _approx_top_products_sql()
