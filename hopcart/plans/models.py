"""Learned and statistical views of the order flow: approval model, demand
forecast, anomaly scores and customer segments.

Training uses Spark ML (distributed aggregation over partitions); statistics
such as medians use approximate percentiles, which are mergeable sketches, so
no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.functions.clock import seconds_between
from hopcart.functions.pricing import is_finite
from hopcart.plans.quoting import quotes
from hopcart.plans.reports import OrderBook
from hopcart.plans.settling import first_answers
from hopcart.schemas import APPROVED, DECLINED, FULFILLED
from hopcart.sources.messages import first_deliveries
from hopcart.sources.tables import Tables


def _finite_or(c: str, default: float = 0.0):
    return F.when(is_finite(c), F.col(c)).otherwise(F.lit(default))


def quote_features(q: DataFrame) -> DataFrame:
    """Numeric features of a quote known before the customer answers."""
    return q.select(
        "*",
        F.log1p(F.greatest(_finite_or("price"), F.lit(0.0))).alias("f_log_price"),
        (~is_finite("price")).cast("double").alias("f_unpriced"),
        _finite_or("hops").alias("f_hops"),
        (~is_finite("hops")).cast("double").alias("f_unreachable"),
        F.col("quantity").cast("double").alias("f_quantity"),
        F.log1p(F.greatest(F.coalesce("unit_price", F.lit(0.0)), F.lit(0.0))).alias("f_log_unit_price"),
        F.coalesce("weight", F.lit(0.0)).alias("f_weight"),
        F.coalesce("weight_fee", F.lit(0.0)).alias("f_fee"),
        F.hour("date").cast("double").alias("f_hour"),
        F.dayofweek("date").cast("double").alias("f_weekday"),
    )


QUOTE_FEATURES = ["f_log_price", "f_unpriced", "f_hops", "f_unreachable", "f_quantity", "f_log_unit_price",
                  "f_weight", "f_fee", "f_hour", "f_weekday"]


def approval_model(spark: SparkSession, root: str, test_days: int = 7) -> DataFrame:
    """Each quote's chance of approval, learned from price, distance and order features.

    Examples are quotes whose first answer is exactly 'Aprovado' (1) or 'Reprovado' (0).
    The last ``test_days`` calendar days of order dates are held out; a regularised
    logistic regression on standardised features is trained on the rest and scores the
    held-out examples.
    """
    t = Tables(spark, root)
    q = quotes(t).checkpoint(eager=True)
    answers = first_answers(t)
    examples = (q.join(answers, q["id"] == answers["order_id"])
                .where(F.col("answer").isin(APPROVED, DECLINED))
                .withColumn("label", (F.col("answer") == APPROVED).cast("int")))
    last_day = q.agg(F.max(F.to_date("date"))).first()[0]
    cutoff = F.date_sub(F.lit(last_day), test_days - 1)
    feats = quote_features(examples).checkpoint(eager=True)
    train = feats.where(F.to_date("date") < cutoff)
    test = feats.where(F.to_date("date") >= cutoff)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=QUOTE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select("seq", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_approve"))


def demand_forecast(spark: SparkSession, root: str, horizon_days: int = 7, history_days: int = 28,
                    as_of=None) -> DataFrame:
    """Units per product and store forecast for the ``horizon_days`` after ``as_of``
    (default: the last order day), to plan restocking.

    The level is each pair's mean daily units over the last ``history_days`` (days
    without orders count as zero); it is spread over weekdays with the store's weekday
    profile over the same history.  Each row also carries the opening stock and whether
    the forecast demand up to that day exceeds it.
    """
    t = Tables(spark, root)
    orders = first_deliveries(t.order_message).select("id_product", "id_store", F.to_date("date").alias("day"),
                                                      "quantity")
    last = orders.agg(F.max("day")).first()[0] if as_of is None else as_of
    start = F.date_sub(F.lit(last), history_days - 1)
    hist = orders.where((F.col("day") >= start) & (F.col("day") <= F.lit(last)))
    level = hist.groupBy("id_product", "id_store").agg(
        (F.sum("quantity") / F.lit(float(history_days))).alias("daily_units"))
    by_weekday = hist.groupBy("id_store", F.dayofweek("day").alias("weekday")).agg(F.sum("quantity").alias("u"))
    store_total = Window.partitionBy("id_store")
    profile = by_weekday.select("id_store", "weekday",
                                (F.col("u") * 7.0 / F.sum("u").over(store_total)).alias("weekday_factor"))
    future = level.withColumn("day", F.explode(F.sequence(F.date_add(F.lit(last), 1),
                                                          F.date_add(F.lit(last), horizon_days))))
    future = future.join(profile, (future["id_store"] == profile["id_store"])
                         & (F.dayofweek(future["day"]) == profile["weekday"]), "left").drop(profile["id_store"])
    forecast = future.select("id_product", "id_store", "day",
                             (F.col("daily_units") * F.coalesce("weekday_factor", F.lit(0.0))).alias("forecast_units"))
    upto = Window.partitionBy("id_product", "id_store").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    forecast = forecast.withColumn("cumulative_units", F.sum("forecast_units").over(upto))
    stock = t.stock.select("id_product", "id_store", F.col("quantity").alias("on_hand"))
    return forecast.join(stock, ["id_product", "id_store"], "left").withColumn(
        "short", F.col("on_hand").isNotNull() & (F.col("cumulative_units") > F.col("on_hand")))


def _robust_z(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """|value - median| / (1.4826 * MAD) within ``group``, from approximate percentiles."""
    med = df.groupBy(*group).agg(F.percentile_approx(value, 0.5, 10000).alias("__m"))
    d = df.join(med, group, "left").withColumn("__dev", F.abs(F.col(value) - F.col("__m")))
    mad = d.groupBy(*group).agg(F.percentile_approx("__dev", 0.5, 10000).alias("__mad"))
    scale = F.greatest(F.col("__mad") * 1.4826, F.lit(1e-9))
    return d.join(mad, group, "left").withColumn(name, F.coalesce(F.col("__dev") / scale, F.lit(0.0))).drop(
        "__m", "__dev", "__mad")


def order_anomaly_scores(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """How unusual each quote is in quantity (against its product), price (against its
    store), arrival delay and route (hops, against its store), as robust z-scores; the
    score is the largest, and quotes above ``threshold`` are flagged."""
    q = quotes(Tables(spark, root))
    base = q.select("seq", "id", "id_store", "id_product", F.col("quantity").cast("double").alias("quantity"),
                    F.log1p(F.greatest(_finite_or("price"), F.lit(0.0))).alias("log_price"),
                    seconds_between("date", "received_at").alias("delay"),
                    _finite_or("hops", -1.0).alias("hops_f"), (~is_finite("hops")).alias("unreachable"))
    base = base.checkpoint(eager=True)
    scored = _robust_z(base, ["id_product"], "quantity", "z_quantity")
    scored = _robust_z(scored, ["id_store"], "log_price", "z_price")
    scored = _robust_z(scored.withColumn("__all", F.lit(0)), ["__all"], "delay", "z_delay").drop("__all")
    scored = _robust_z(scored, ["id_store"], "hops_f", "z_route")
    score = F.greatest("z_quantity", "z_price", "z_delay", "z_route")
    return scored.select("seq", "id", "id_store", "id_product", "z_quantity", "z_price", "z_delay", "z_route",
                         "unreachable", score.alias("score"),
                         ((score > threshold) | F.col("unreachable")).alias("flagged"))


def customer_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers clustered (k-means on standardised features) by order frequency, spend,
    distance to the stores they order from and approval behaviour."""
    t = Tables(spark, root)
    book = OrderBook(t)
    answers = first_answers(t)
    fulfilled = (book.settled.where(F.col("outcome") == FULFILLED).groupBy(F.col("order_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("fulfilled_attempts")))
    o = book.orders.join(answers, book.orders["id"] == answers["order_id"], "left").join(fulfilled, "id", "left")
    per = o.groupBy("id_user").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.coalesce(F.sum(F.when(is_finite("price"), F.col("price") * F.col("fulfilled_attempts"))), F.lit(0.0))
        .alias("spend"),
        F.coalesce(F.avg(F.when(is_finite("hops"), F.col("hops"))), F.lit(0.0)).alias("mean_hops"),
        F.coalesce(F.avg(F.when(F.col("answer").isNotNull(), (F.col("answer") == APPROVED).cast("double"))),
                   F.lit(0.0)).alias("approval_rate"),
        F.avg("quantity").alias("mean_quantity"))
    cols = ["orders", "spend", "mean_hops", "approval_rate", "mean_quantity"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    per = per.checkpoint(eager=True)
    model = pipeline.fit(per)
    return model.transform(per).select("id_user", F.col("segment").cast("int"), *cols)
