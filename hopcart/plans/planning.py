"""Planning reports: restocking, store coverage and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hopcart.operators import coverage
from hopcart.operators.graph import hop_table, known_links, store_landmarks, vertex_ids
from hopcart.operators.resolve import users_by_id
from hopcart.operators.settlement import stock_movements
from hopcart.plans.settling import merge_stock, separate_folder, settled_decisions
from hopcart.schemas import FULFILLED, INSUFFICIENT, SKIPPED, STOCK_KEY
from hopcart.session import written
from hopcart.sources.messages import first_deliveries
from hopcart.sources.tables import Tables

LAST_DATE = "9999-12-31"


def reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Per stock row, the day on which its remaining stock is used up if demand goes on as settled.

    Demand is the pair's fulfilled units over all days on which decisions were made.  A pair
    without stock has 0 days left, one with stock but without demand has null.
    """
    t = Tables(spark, root)
    settled = written(settled_decisions(t).select(*STOCK_KEY, "quantity", "outcome", "decided_at"), "settled")
    span = settled.where(F.col("outcome") != SKIPPED).agg(
        F.min(F.to_date("decided_at")).alias("first"), F.max(F.to_date("decided_at")).alias("last")).first()
    last = F.lit(span["last"]).cast("date")
    days = (span["last"] - span["first"]).days + 1 if span["last"] else None
    stock, sold = F.col("quantity").cast("decimal(19,0)"), F.col("fulfilled_units").cast("decimal(19,0)")
    needed = stock * F.lit(days).cast("decimal(10,0)") + sold - 1
    left = (F.when(F.col("quantity") <= 0, F.lit(0))
            .when(F.col("fulfilled_units") > 0, F.call_function("div", needed, sold)).cast("bigint"))
    room = F.datediff(F.lit(LAST_DATE).cast("date"), last)
    return stock_movements(settled, t.stock).select(
        *STOCK_KEY, "quantity", "fulfilled_units", left.alias("days_left")).withColumn(
        "runs_out_on", F.when(F.col("days_left") <= room, F.date_add(last, F.least("days_left", room).cast("int"))))


def daily_stock_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day and stock pair with attempts: the stock before and after the day, and what was settled.

    With ``out``, the stock table there gets the latest quantity of every pair listed, and its other
    rows stay.  Days are always settled from the opening stock in ``root``, so a repeated run
    writes the same quantities; for that, ``out`` must be another folder.
    """
    separate_folder(root, out)
    t = Tables(spark, root)
    attempts = settled_decisions(t).where(F.col("outcome").isin(FULFILLED, INSUFFICIENT))
    fulfilled = F.col("outcome") == FULFILLED
    days = attempts.groupBy(F.to_date("decided_at").alias("day"), *STOCK_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(fulfilled).alias("fulfilled"),
        F.count_if(~fulfilled).alias("cancelled"),
        F.sum(F.when(fulfilled, F.col("quantity")).otherwise(0)).alias("units"),
        F.max(F.struct("decided_at", "seq", "remaining"))["remaining"].alias("closing"))
    days = days.select("day", *STOCK_KEY, (F.col("closing") + F.col("units")).alias("opening"),
                       "attempts", "fulfilled", "cancelled", "closing")
    if out is not None:
        days = written(days, "stock-days")
        latest = days.groupBy(*STOCK_KEY).agg(F.max_by("closing", "day").alias("quantity"))
        merge_stock(latest, t.stock, out)
    return days


def _customers(t: Tables) -> DataFrame:
    """(neighborhood_id, users): customers per neighborhood, of users whose rows agree on it."""
    return (users_by_id(t.users).where("user_agrees")
            .groupBy(F.col("user_neighborhood").alias("neighborhood_id")).agg(F.count(F.lit(1)).alias("users"))
            .join(vertex_ids(t.neighborhood).withColumnRenamed("id", "neighborhood_id"), "neighborhood_id"))


def _gaps_and_reach(t: Tables, max_hops: int) -> tuple[DataFrame, DataFrame]:
    """Neighborhoods with customers but no store within ``max_hops`` links, and (neighborhood_id, at) for
    every neighborhood ``at`` within as many links of one."""
    nearest = hop_table(t.neighborhood, t.neighbors, t.store).groupBy(F.col("id").alias("neighborhood_id")).agg(
        F.min("hops").alias("nearest_hops"))
    gaps = written(_customers(t).join(nearest, "neighborhood_id", "left")
                   .where(F.col("nearest_hops").isNull() | (F.col("nearest_hops") > max_hops)), "coverage-gaps")
    links = written(known_links(t.neighborhood, t.neighbors), "links")
    reach = gaps.select("neighborhood_id", F.col("neighborhood_id").alias("at"))
    for _ in range(max_hops):
        step = reach.join(links, reach["at"] == links["src"]).select("neighborhood_id", F.col("dst").alias("at"))
        reach = written(reach.unionByName(step).distinct(), "coverage-reach")
    return gaps, reach


def store_coverage_gaps(spark: SparkSession, root: str, max_hops: int = 1) -> DataFrame:
    """Neighborhoods with customers but no store within ``max_hops`` links, with the customers
    that a new store there would newly cover."""
    gaps, reach = _gaps_and_reach(Tables(spark, root), max_hops)
    gained = (reach.join(gaps.select(F.col("neighborhood_id").alias("at"), "users"), "at")
              .groupBy("neighborhood_id").agg(F.sum("users").alias("users_gained")))
    return gaps.join(gained, "neighborhood_id").select("neighborhood_id", "users", "nearest_hops", "users_gained")


def new_store_sites(spark: SparkSession, root: str, max_hops: int = 1) -> DataFrame:
    """Neighborhoods for new stores, best first, until every customer has a store within ``max_hops`` links."""
    gaps, reach = _gaps_and_reach(Tables(spark, root), max_hops)
    places = reach.join(gaps, "neighborhood_id").select(F.col("at").alias("site"), F.col("neighborhood_id").alias("place"), "users")
    return coverage.choose_sites(places).withColumnRenamed("site", "neighborhood_id")


def critical_links(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood links whose loss would cut customers off from every store, with how many it would cut off."""
    t = Tables(spark, root)
    found = coverage.critical_links(known_links(t.neighborhood, t.neighbors), store_landmarks(t.store, t.neighborhood),
                                    _customers(t).withColumnRenamed("neighborhood_id", "id"))
    return found.withColumnsRenamed({"src": "neighborhood_a", "dst": "neighborhood_b"})


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of customers by first order, and how many of each order again in later weeks."""
    orders = first_deliveries(Tables(spark, root).order_message)
    active = orders.select("id_user", F.trunc(F.to_date("date"), "week").alias("week")).distinct()
    active = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("id_user")))
    weeks = active.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    # everyone in a cohort ordered in its first week
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return weeks.select("cohort_week", "weeks_later", size.alias("cohort_size"), "customers")
