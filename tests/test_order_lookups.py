"""Order lookups when one product has most of the orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from hopcart.operators.resolve import lookup_orders


def test_orders_of_the_best_seller_are_split_over_tasks(spark):
    n = 200_000
    product = F.when(F.col("id") % 2 == 0, F.lit("p0")).otherwise(F.concat(F.lit("p"), F.col("id") % 1000))
    orders = spark.range(0, n, 1, 8).select(
        F.col("id").alias("seq"), product.alias("id_product"), F.concat(F.lit("u"), F.col("id") % 500).alias("id_user"),
        F.lit("s1").alias("id_store"))
    products = spark.range(1000).select(F.concat(F.lit("p"), "id").alias("id"), F.lit(2.0).alias("price"),
                                        F.lit(1.0).alias("weight"))
    users = spark.range(499).select(F.concat(F.lit("u"), "id").alias("id"), F.lit("n1").alias("neighborhood_id"))
    store = spark.createDataFrame([("s1", "n1", 1.0)], "id string, neighborhood_id string, weight_fee double")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        counts = lookup_orders(orders, users, store, products).groupBy("reason").count()
        assert {r["reason"]: r["count"] for r in counts.collect()} == {None: n - n // 500, "user": n // 500}
        assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
