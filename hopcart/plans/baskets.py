"""Products that the same customers order on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.session import written
from hopcart.sources.messages import DECODED_MESSAGES_SQL, first_deliveries
from hopcart.sources.tables import Tables

PART_ITEMS = 500  # items of a basket that are paired with as many others in one group


def pair_counts(items: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """(product_a, product_b, baskets) for products that share a basket, from distinct (basket, id_product).

    A large basket is cut into parts, and every two parts meet in a group of their own, so no
    group grows with its basket.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / part_items).cast("int").alias("parts"))
    placed = items.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("id_product"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "basket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "id_product")
    meeting = ["basket", "first", "second"]
    other = placed.select(*meeting, F.col("own").alias("own_b"), F.col("id_product").alias("product_b"))
    # products of one part meet in that part's own group only
    pairs = placed.withColumnRenamed("id_product", "product_a").join(other, meeting).where(
        (F.col("product_a") < F.col("product_b")) & ((F.col("first") == F.col("second")) | (F.col("own") != F.col("own_b"))))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share a basket, the products one customer orders on one day.

    ``lift`` compares the baskets with both to what independent choices would give: above 1, the two
    are bought together more often than by chance.
    """
    orders = first_deliveries(Tables(spark, root).order_message)
    items = written(orders.select(F.struct("id_user", F.to_date("date").alias("day")).alias("basket"), "id_product")
                    .distinct(), "basket-items")
    single = written(items.groupBy("id_product").agg(F.count(F.lit(1)).alias("baskets")), "baskets-by-product")
    total = items.select(F.count_distinct("basket")).first()[0]
    return (pair_counts(items)
            .join(single.select(F.col("id_product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(single.select(F.col("id_product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                    .alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + DECODED_MESSAGES_SQL + """,
items AS (SELECT DISTINCT id_user, CAST(date AS DATE) AS day, id_product FROM orders),
single AS (SELECT id_product, count(*) AS n FROM items GROUP BY id_product)
SELECT p.*, a.n AS baskets_a, b.n AS baskets_b,
       CAST(p.baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT id_user, day FROM items))
       / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.id_product AS product_a, y.id_product AS product_b, count(*) AS baskets
      FROM items x JOIN items y ON x.id_user = y.id_user AND x.day = y.day AND x.id_product < y.id_product
      GROUP BY ALL) p
JOIN single a ON a.id_product = product_a JOIN single b ON b.id_product = product_b
"""
